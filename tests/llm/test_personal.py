"""Personal data against the plain patterns. All addresses and numbers are made up for the test."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.personal import find_personal_data, luhn, mod97, propose, score


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 16 <= len(digits(m[0])) <= 19 and luhn(digits(m[0])):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(digits(m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet=st.sampled_from("a@.-+%_0123456789 25()é@.."), max_size=50))
def test_spans_equal_plain_patterns(text):
    assert [s for s in propose(text) if s[0] != "iban"] == plain(text)


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    assert score("pay by card 4111111111111111", "card", 12, 28) > score("order number 4111111111111111", "card", 13, 29)


def test_rows(spark):
    texts = [None, "", "é me@example.org", "Bank: GB82 WEST 1234 5698 7654 32.", "card 4111 1111 1111 1111", "9" * 50_000, "a" * 50_000 + "@"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]] for r in find_personal_data(df).collect()}
    assert got == {0: [], 1: [], 2: [("email", 2, 16)], 3: [("iban", 6, 33)], 4: [("card", 5, 24)], 5: [], 6: []}
    assert find_personal_data(df.limit(0)).count() == 0


def test_account_numbers_before_other_capitals():
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "DE89370400440532013000", "NO93 8601 1117 947"]
    for number in numbers:
        for after in ("", " BIC CAIXESBB", " SWIFT", " 2024 EUR", "."):
            assert list(propose(f"REF AB12 CODE {number}{after}"))[-1] == ("iban", 14, 14 + len(number))
    text = " ".join(numbers)
    assert [text[a:b] for kind, a, b in propose(text) if kind == "iban"] == numbers


def test_context_removes_no_confirmed_number(spark):
    texts = ["In order to pay, use DE89 3704 0044 0532 0130 00", "order number 7, DE89 3704 0044 0532 0130 00"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["kind"], s["start"], s["score"]) for s in r["spans"]] for r in find_personal_data(df).collect()}
    assert got == {0: [("iban", 21, 0.7)], 1: [("iban", 16, 0.4)]}
    assert score("version 1.2.3.4", "ip", 8, 15) < score("in order to reach 1.2.3.4", "ip", 18, 25)
