"""Post text: cleaning, lexicon sentiment, word and hashtag counts, collocations, de-duplication.

Everything runs as native expressions: regexp_replace and split for text,
posexplode plus broadcast joins of the (small, fixed) lexicon for scoring,
and partial aggregation before every shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import clean_text, post_instant, strip_ws, tokens
from quarry.operators.common import broadcast_if_small, top_k
from quarry.session import materialize

# Booster weights by distance from the scored word (1, 2 or 3 tokens back).
BOOSTER_WEIGHTS = (1.0, 0.95, 0.9)
# Multiplier of a valence preceded by a negation.
NEGATION_SCALAR = -0.74
# 'never so' / 'never this' before a word intensifies instead of negating.
NEVER_INTENSIFIER = 1.25
# Valence scaling before and after the first 'but'.
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
# Normalisation constant of the compound score s / sqrt(s^2 + alpha).
COMPOUND_ALPHA = 15.0


def scored_tokens(cleaned: Column) -> Column:
    """Tokens that can carry sentiment: white-space pieces of two or more characters."""
    return F.filter(tokens(cleaned), lambda t: F.length(t) >= 2)


def sentiment_scores(posts: DataFrame, lexicon: DataFrame, key: str = "post_id", text: str = "clean_text") -> DataFrame:
    """Compound sentiment in [-1, 1] of each row's cleaned text, rounded to 4 places.

    A word's valence comes from the lexicon (kind 'word'); up to three
    preceding tokens that are not lexicon words may boost it (kind
    'booster', weighted by distance) or negate it (kind 'negation'), and
    'never so' / 'never this' intensify it. 'kind' before 'of' scores 0.
    Valences before the first 'but' are halved and those after it raised by
    half. A row with no scored word gets 0, and every input row is kept.
    """
    lex = broadcast_if_small(lexicon.select("token", "kind", F.col("valence").cast("double").alias("valence")))
    base = posts.select(F.col(key), scored_tokens(F.col(text)).alias("__t"))
    base = base.withColumn("__but", F.array_position(F.col("__t"), "but"))
    ex = base.select(key, "__t", "__but", F.posexplode_outer("__t").alias("__i", "__tok"))
    i = F.col("__i")

    def back(d: int) -> Column:
        return F.when(i >= d, F.element_at(F.col("__t"), (i - d + 1).cast("int")))

    ex = ex.select(
        key, "__but", "__i", "__tok",
        back(1).alias("__p1"), back(2).alias("__p2"), back(3).alias("__p3"),
        F.try_element_at(F.col("__t"), (i + 2).cast("int")).alias("__next"),
    )
    for name in ("tok", "p1", "p2", "p3"):
        side = lex.select(
            F.col("token").alias(f"__lt_{name}"), F.col("kind").alias(f"__k_{name}"), F.col("valence").alias(f"__v_{name}")
        )
        ex = ex.join(side, F.col(f"__{name}") == F.col(f"__lt_{name}"), "left")
    word = F.col("__k_tok") == "word"
    kind_of = (F.col("__tok") == "kind") & (F.coalesce(F.col("__next"), F.lit("")) == "of")
    ex = ex.withColumn("__v", F.coalesce(F.when(word & ~kind_of, F.col("__v_tok")), F.lit(0.0)))
    # The token right after position i - d: the scored word itself for d = 1.
    after = {1: F.col("__tok"), 2: F.col("__p1"), 3: F.col("__p2")}
    v = F.col("__v")
    for d, weight in zip((1, 2, 3), BOOSTER_WEIGHTS):
        prev, kind, val = F.col(f"__p{d}"), F.col(f"__k_p{d}"), F.col(f"__v_p{d}")
        ex = ex.withColumn(f"__g{d}", (v != 0) & prev.isNotNull() & (F.coalesce(kind, F.lit("")) != "word"))
        gate = F.col(f"__g{d}")
        ex = ex.withColumn("__v", F.when(gate & (kind == "booster"), v + val * F.signum(v) * F.lit(weight)).otherwise(v))
        never = (prev == "never") & after[d].isin("so", "this")
        ex = ex.withColumn(
            "__v",
            F.when(gate & never, v * F.lit(NEVER_INTENSIFIER))
            .when(gate & (kind == "negation"), v * F.lit(NEGATION_SCALAR))
            .otherwise(v),
        )
    but_pos = F.col("__but") - 1
    v = (
        F.when((F.col("__but") > 0) & (i < but_pos), v * F.lit(BUT_BEFORE))
        .when((F.col("__but") > 0) & (i > but_pos), v * F.lit(BUT_AFTER))
        .otherwise(v)
    )
    sums = ex.select(key, F.coalesce(v, F.lit(0.0)).alias("__v")).groupBy(key).agg(F.sum("__v").alias("__s"))
    s = F.col("__s")
    return sums.select(key, F.round(s / F.sqrt(s * s + F.lit(COMPOUND_ALPHA)), 4).alias("compound"))


def sentiment_class(compound: Column, cut: float = 0.05) -> Column:
    """'positive' at or above cut, 'negative' at or below -cut, else 'neutral'."""
    return F.when(compound >= cut, "positive").when(compound <= -cut, "negative").otherwise("neutral")


def with_clean_text(posts: DataFrame, content: str = "content") -> DataFrame:
    return posts.withColumn("clean_text", clean_text(F.col(content)))


def _stop_table(stop_words: DataFrame, column: str = "word") -> DataFrame:
    return broadcast_if_small(stop_words.select(F.col(column).alias("__stop")).distinct())


def remove_stop_words(posts: DataFrame, stop_words: DataFrame, key: str, text: str = "clean_text") -> DataFrame:
    """key and tokens: the white-space pieces of each cleaned text, in order, without stop words.

    A post of which nothing is left has an empty list. There may be any number of stop words.
    """
    pieces = posts.select(key, F.posexplode(tokens(F.col(text))).alias("at", "token"))
    kept = pieces.join(_stop_table(stop_words), F.col("token") == F.col("__stop"), "left_anti")
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("at", "token"))), lambda p: p["token"])
    left = kept.groupBy(key).agg(ordered.alias("tokens"))
    return posts.select(key).join(left, key, "left").select(key, F.coalesce("tokens", F.array().cast("array<string>")).alias("tokens"))


def word_counts(posts: DataFrame, stop_words: DataFrame, text: str = "clean_text", fold_plurals: bool = True) -> DataFrame:
    """Occurrences of each non-stop word of two or more letters over all rows.

    A word ending in 's' (not 'ss') whose singular also occurs is counted
    under the singular.
    """
    stop = _stop_table(stop_words)
    words = posts.select(F.explode(scored_tokens(F.col(text))).alias("word"))
    words = words.join(stop, F.col("word") == F.col("__stop"), "left_anti")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    if not fold_plurals:
        return counts
    return fold_plural_counts(counts)


def singular_map(counts: DataFrame) -> DataFrame:
    """word -> standard form: the singular when it also occurs, else the word itself."""
    vocab = counts.select(F.col("word").alias("__singular"))
    plural = F.col("word").endswith("s") & ~F.col("word").endswith("ss") & (F.length("word") > 1)
    cand = counts.select("word", F.when(plural, F.expr("substring(word, 1, length(word) - 1)")).alias("__cand"))
    joined = cand.join(vocab, F.col("__cand") == F.col("__singular"), "left")
    return joined.select("word", F.coalesce(F.col("__singular"), F.col("word")).alias("standard"))


def fold_plural_counts(counts: DataFrame) -> DataFrame:
    std = singular_map(counts)
    return counts.join(std, "word").groupBy(F.col("standard").alias("word")).agg(F.sum("count").alias("count"))


def word_frequencies(posts: DataFrame, stop_words: DataFrame, n: int = 200, text: str = "clean_text") -> DataFrame:
    """The n most frequent words with weight = count / the largest count."""
    counts = word_counts(posts, stop_words, text)
    top = top_k(counts, n, [F.desc("count"), F.asc("word")])
    return top.withColumn("weight", F.col("count") / F.max("count").over(_whole())).select("word", "count", "weight", "rank")


def _whole():
    from pyspark.sql import Window

    return Window.partitionBy()


def collocation_score(c12: Column, c1: Column, c2: Column, n: Column) -> Column:
    """How much better than chance a pair's two words explain each other (Dunning's G squared).

    The words' occurrences fall into four cells: both together, either alone, and
    neither. Each cell adds observed x log(observed / expected), the expected count
    being that of independent words. Pairs that attract no more than chance score 0.
    """
    cells = [(c12, c1 * c2), (c1 - c12, c1 * (n - c2)), (c2 - c12, (n - c1) * c2), (n - c1 - c2 + c12, (n - c1) * (n - c2))]
    terms = [F.when((seen > 0) & (chance > 0), seen * F.log(seen * n / chance)).otherwise(0.0) for seen, chance in cells]
    return F.when(c12 * n > c1 * c2, 2 * sum(terms[1:], terms[0])).otherwise(0.0)


def collocations(posts: DataFrame, stop_words: DataFrame, threshold: float = 30.0, text: str = "clean_text") -> DataFrame:
    """Word and word-pair counts after promoting collocations.

    Pairs are adjacent tokens of one row (never across rows) where neither is
    a stop word. A pair whose log-likelihood score exceeds the threshold
    becomes a term of its own, and its count is taken from both words. Terms
    whose count falls to zero or below are dropped. Output: term, kind
    ('word' or 'pair'), count, and score for pairs.
    """
    stop = _stop_table(stop_words)
    toks = posts.select(scored_tokens(F.col(text)).alias("__t"))
    pairs = toks.select(
        F.explode(F.arrays_zip(F.slice("__t", 1, F.greatest(F.size("__t") - 1, F.lit(0))).alias("w1"),
                               F.slice("__t", 2, F.greatest(F.size("__t") - 1, F.lit(0))).alias("w2"))).alias("p")
    ).select(F.col("p.w1").alias("w1"), F.col("p.w2").alias("w2"))
    pairs = pairs.join(stop, F.col("w1") == F.col("__stop"), "left_anti").join(stop, F.col("w2") == F.col("__stop"), "left_anti")
    # Counts are written once; everything after joins these small tables, not the posts.
    raw = materialize(word_counts(posts, stop_words, text, fold_plurals=False))
    std = materialize(singular_map(raw))
    uni = raw.join(std, "word").groupBy(F.col("standard").alias("word")).agg(F.sum("count").alias("count"))
    n_words = raw.agg(F.sum("count")).first()[0] or 0
    pair_counts = materialize(pairs.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("c12")))
    s1 = std.select(F.col("word").alias("w1"), F.col("standard").alias("s1"))
    s2 = std.select(F.col("word").alias("w2"), F.col("standard").alias("s2"))
    u1 = uni.select(F.col("word").alias("s1"), F.col("count").alias("c1"))
    u2 = uni.select(F.col("word").alias("s2"), F.col("count").alias("c2"))
    scored = (
        pair_counts.join(s1, "w1").join(s2, "w2").join(u1, "s1").join(u2, "s2")
        .withColumn("__n", F.lit(n_words))
    )
    scored = scored.withColumn(
        "score", collocation_score(F.col("c12").cast("double"), F.col("c1").cast("double"), F.col("c2").cast("double"), F.col("__n").cast("double"))
    )
    promoted = scored.filter(F.col("score") > threshold)
    taken = promoted.select(F.col("s1").alias("word"), "c12").unionByName(promoted.select(F.col("s2").alias("word"), "c12"))
    taken = taken.groupBy("word").agg(F.sum("c12").alias("__taken"))
    words = uni.join(taken, "word", "left").select(
        F.col("word").alias("term"), F.lit("word").alias("kind"),
        (F.col("count") - F.coalesce(F.col("__taken"), F.lit(0))).alias("count"), F.lit(None).cast("double").alias("score"),
    )
    pair_terms = promoted.select(
        F.concat_ws(" ", "w1", "w2").alias("term"), F.lit("pair").alias("kind"), F.col("c12").alias("count"), "score"
    )
    return words.unionByName(pair_terms).filter(F.col("count") > 0)


def hashtag_entries(hashtags: Column) -> Column:
    """Tags lower-cased and stripped, empty ones removed."""
    return F.filter(F.transform(F.coalesce(hashtags, F.array().cast("array<string>")), lambda t: F.lower(strip_ws(t))),
                    lambda t: t.isNotNull() & (F.length(t) > 0))


def hashtag_counts(posts: DataFrame, n: int = 20, column: str = "hashtags") -> DataFrame:
    """The n most used tags; a tag twice in one post counts twice."""
    tags = posts.select(F.explode(hashtag_entries(F.col(column))).alias("hashtag"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, n, [F.desc("count"), F.asc("hashtag")])


def hashtag_sentiment(posts: DataFrame, scores: DataFrame, key: str = "post_id", min_posts: int = 5, column: str = "hashtags") -> DataFrame:
    """Mean compound of the posts carrying each tag used by at least min_posts posts."""
    tags = posts.select(key, F.explode(F.array_distinct(hashtag_entries(F.col(column)))).alias("hashtag"))
    joined = tags.join(scores, key)
    out = joined.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"), F.avg("compound").alias("mean_compound"))
    return out.filter(F.col("n") >= min_posts)


# A retweet prefix: 'RT @name: ' at the start of the text.
RETWEET_PREFIX = r"^RT @[A-Za-z0-9_]+: "


def dedupe_posts(posts: DataFrame, key: str = "post_id", content: str = "content", date: str = "date") -> DataFrame:
    """One row per distinct text: the earliest post (then smallest id) and the number of copies.

    The text key drops one leading retweet prefix and strips white space;
    case and inner spacing count. min_by and count combine partially before
    the shuffle, so a text repeated by a third of all posts is still cheap.
    """
    keyed = posts.select(
        F.col(key), strip_ws(F.regexp_replace(F.col(content), RETWEET_PREFIX, "")).alias("text_key"),
        post_instant(F.col(date)).alias("__instant"),
    )
    order = F.struct(F.coalesce(F.col("__instant"), F.lit("9999-12-31").cast("timestamp")), F.col(key))
    return keyed.groupBy("text_key").agg(F.min_by(F.col(key), order).alias(key), F.count(F.lit(1)).alias("copies")).select(
        key, "text_key", "copies"
    )


def search_posts(posts: DataFrame, terms: Sequence[str], n: int = 1000, key: str = "post_id", content: str = "content", date: str = "date") -> DataFrame:
    """The latest n posts whose text contains every term, ignoring case."""
    cond = F.lit(True)
    for t in terms:
        cond = cond & F.lower(F.col(content)).contains(t.lower())
    hits = posts.filter(cond).withColumn("__instant", post_instant(F.col(date)))
    top = top_k(hits, n, [F.desc_nulls_last("__instant"), F.asc(key)])
    return top.select(key, date, content, "rank")
