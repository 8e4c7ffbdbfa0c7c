"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

# Order of the kinds in results. The first four are counted and hashed per document.
KINDS = ("email", "ip", "card", "phone", "iban")
COUNTED = KINDS[:4]

# Words within CONTEXT characters that make a kind more likely, and those that speak for another kind of number.
CONTEXT = 40
SUPPORT = {
    "email": re.compile(r"mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.I),
    "card": re.compile(r"card|visa|credit|payment|expir", re.I),
    "phone": re.compile(r"phone|\btel\b|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
}
# '#' also stands for the span itself, as in 'version 1.2.3.4'.
AGAINST = re.compile(r"\b(version|release|order|part|serial|article) (#|(no|number|id)\b)", re.I)
# Score of a span without context: what its pattern and checksum prove by themselves.
CERTAINTY = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.5, "iban": 0.7}
WITH_SUPPORT, WITH_DOUBT = 0.2, -0.3

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGIT = re.compile(r"[0-9]")
# A failed run of digits fails from each of its digits, so only its first is tried.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN_START = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
# Characters of an account number by country, without spaces; also for countries that use such numbers without being registered.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
        26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def mod97(code: str) -> bool:
    """Check digits of an international bank account number."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


@cache
def _iban_pattern(length: int) -> re.Pattern[str]:
    """An account number of so many characters, written in one or in groups of four."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}(?![A-Za-z0-9])")


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Numbers as long as their country prescribes, whatever stands behind them, if the check digits confirm them."""
    done = 0
    for m in IBAN_START.finditer(text):
        length = IBAN_LENGTHS.get(m[0][:2])
        match = _iban_pattern(length).match(text, m.start()) if length and m.start() >= done else None
        if match and mod97(match[0].replace(" ", "")):
            done = match.end()
            yield match.span()


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each '@' outwards: the local part reaches back to the last match or the first other character."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def propose(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans by kind, then start, in characters."""
    if "@" in text:
        yield from (("email", a, b) for a, b in _emails(text))
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 3 or len(p) == 3 and p <= "255" for p in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    yield from (("iban", a, b) for a, b in _ibans(text))


def score(text: str, kind: str, start: int, end: int) -> float:
    """How likely a confirmed span is personal data, from 0 to 1, given the words around it."""
    around = text[max(0, start - CONTEXT) : start] + "#" + text[end : end + CONTEXT]
    value = CERTAINTY[kind] + WITH_SUPPORT * bool(SUPPORT[kind].search(around)) + WITH_DOUBT * bool(AGAINST.search(around))
    return round(min(1.0, max(0.0, value)), 2)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())])
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text.as_py() or ""
            rows.append([{"kind": k, "start": a, "stop": b, "score": score(text, k, a, b)} for k, a, b in propose(text)])
        yield pa.record_batch([batch["id"], pa.array(rows, pa.list_(span))], names=["id", "spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number and spans (kind, start, stop, score) of every row, by kind and start.

    Positions count characters, stop excluded. A null text has no spans; rows
    are judged one by one.
    """
    base = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = base.mapInArrow(_scan, "id long, spans array<struct<kind: string, start: long, stop: long, score: double>>")
    return found.withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind, all spans with their scores, and a hash of those of the counted kinds, for every document."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    counted = F.filter("spans", lambda s: s["kind"].isin(*COUNTED))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    of_kind = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(of_kind, kind))).cast("bigint").alias(f"n_{kind}") for kind in COUNTED]
    return found.select("doc_id", *counts, F.sha2(joined(counted), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"), F.transform("spans", lambda s: s["score"]).alias("scores"))
