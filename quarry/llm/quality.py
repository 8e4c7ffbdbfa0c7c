"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import BREAK_PATTERN, WORD_PATTERN
from quarry.sources.tables import read_table

# Frequent function words of English, French, German and Spanish prose, and the codes of these languages.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "with", "for", "be",
    "de", "la", "le", "les", "et", "des", "que", "un", "une", "en",
    "der", "die", "und", "das", "den", "nicht", "von", "mit", "ein", "zu",
    "el", "los", "las", "y", "por", "se", "para", "con", "no", "del",
]
LANGUAGES = ["en", "fr", "de", "es"]


@dataclass(frozen=True)
class Rule:
    """A document passes if low <= numerator / denominator <= high; a zero denominator passes."""

    name: str
    numerator: str
    denominator: str | None = None
    low: float | None = None
    high: float | None = None

    def passes(self, m: Column) -> Column:
        value = m[self.numerator].cast("double")
        if self.denominator:
            value = value / F.nullif(m[self.denominator], F.lit(0))
        bounds = [value >= self.low] if self.low is not None else []
        bounds += [value <= self.high] if self.high is not None else []
        ok = bounds[0] if len(bounds) == 1 else bounds[0] & bounds[1]
        return F.coalesce(ok, F.lit(True))


# Rejected by these first: too short, or mostly repeated three-word runs.
BASE_RULES = [
    Rule("enough words", "n_words", low=50),
    Rule("repeated three-word runs", "n_repeat_words", "n_words", high=0.5),
]
# Length, symbol, stop-word and line ratios.
RULES = [
    Rule("mean word length", "word_chars", "n_words", low=2.5, high=15),
    Rule("symbols per word", "n_symbols", "n_words", high=0.1),
    Rule("stop words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated lines", "n_dup_lines", "n_lines", high=0.5),
]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute value once and use it any number of times in body."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _next_to_equal(values: Column, part: Callable[[Column], Column]) -> Column:
    """The items of a sorted array whose part equals that of a neighbour."""
    return _let(
        values,
        lambda s: F.filter(s, lambda x, k: (part(x) == part(F.get(s, k - 1))) | (part(x) == part(F.get(s, k + 1)))),
    )


def _repeat_words(words: Column) -> Column:
    """How many words stand in a three-word run that the text has twice or more.

    Runs are hashed and sorted with their positions, so equal ones are
    neighbours. A first sort uses plain numbers, 33 bits of the hash above the
    position, which is quick and leaves few runs to compare by the whole hash.
    The positions found are then sorted and each adds the words that the next
    one doesn't cover.
    """
    hashes = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def repeated(h: Column) -> Column:
        tagged = F.sort_array(F.transform(h, lambda x, i: F.shiftleft(x, 31).bitwiseOR(i.cast("bigint"))))
        alike = F.transform(
            _next_to_equal(tagged, lambda x: F.shiftright(x, 31)),
            lambda x: _let(x.bitwiseAND(F.lit(2**31 - 1)).cast("int"), lambda i: F.struct(F.get(h, i).alias("h"), i.alias("i"))),
        )
        return _next_to_equal(F.sort_array(alike), lambda x: x["h"])

    return _let(
        F.sort_array(F.transform(_let(hashes, repeated), lambda x: x["i"])),
        lambda at: F.aggregate(
            F.transform(at, lambda v, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - v, F.lit(3)))),
            F.lit(0).cast("bigint"),
            lambda total, x: total + x,
        ),
    )


def _language(docs: DataFrame, lang_col: str) -> Column:
    return F.col(lang_col) if lang_col in docs.columns else F.lit(None).cast("string")


def quality_measures(text: Column, lang: Column, stop_words: Sequence[str] = STOP_WORDS, languages: Sequence[str] = LANGUAGES) -> Column:
    """A struct of counts over one whole text; a null text counts as empty.

    Stop words are counted where lang, the text's language, is one of those that
    the list is for; elsewhere their number is null, which passes every rule.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def count(parts: Column) -> Column:
        words, lines, text = parts["words"], parts["lines"], parts["text"]
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.when(lang.isin(list(languages)), F.size(F.filter(words, lambda w: F.lower(w).isin(list(stop_words)))).cast("bigint")).alias("n_stop_words"),
            F.size(lines).cast("bigint").alias("n_lines"),
        )

    words = F.array_remove(F.split(text, BREAK_PATTERN), "")
    return _let(F.struct(words.alias("words"), lines.alias("lines"), text.alias("text")), count)


def all_pass(measures: Column, rules: Sequence[Rule]) -> Column:
    """True where every rule of the table passes."""
    out = F.lit(True)
    for rule in rules:
        out = out & rule.passes(measures)
    return out


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    base_rules: Sequence[Rule] = BASE_RULES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Counts and verdict for every row: one narrow projection, no shuffle.

    Returns the number, the measures, base_failed, kept and failed_rules (names,
    in the tables' order). Each row is judged by itself, so repeated rows and
    null numbers need no care. The stop-word rule is for prose in LANGUAGES by
    lang_col; it is left out where that says otherwise, is null or is absent.
    """
    measured = docs.select(F.col(id_col), quality_measures(F.col(text_col), _language(docs, lang_col)).alias("m"))
    m = F.col("m")
    failed = F.filter(
        F.array(*[F.when(~r.passes(m), F.lit(r.name)) for r in [*base_rules, *rules]]), lambda name: name.isNotNull()
    )
    base_failed = ~all_pass(m, base_rules)
    return measured.select(
        id_col, "m.*", base_failed.alias("base_failed"), (~base_failed & all_pass(m, rules)).alias("kept"), failed.alias("failed_rules")
    )


def good_documents(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", base_rules: Sequence[Rule] = BASE_RULES, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """The rows of docs whose text passes every rule."""
    return docs.filter(_let(quality_measures(F.col(text_col), _language(docs, lang_col)), lambda m: all_pass(m, [*base_rules, *rules])))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_stop_words", "n_lines", "failed_rules",
    )
