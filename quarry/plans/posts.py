"""Public-health post jobs: clean and score captured posts, publish daily sentiment and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import clean_text, strip_ws, written_date
from quarry.operators import text as ops
from quarry.operators.common import ranked
from quarry.operators.spread import retweet_sources, spread_of_posts
from quarry.operators.surges import sentiment_surges as find_surges
from quarry.operators.themes import find_themes
from quarry.session import materialize, run_folder
from quarry.sources import sinks
from quarry.sources.tables import distinct_by, read_table

KEY = "post_id"


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_by(read_table(spark, folder, "posts"), KEY)


def cleaned_posts(posts: DataFrame) -> DataFrame:
    """Posts with post_date (fails on a bad date), clean_text and source ('' when null)."""
    return posts.select(
        KEY,
        written_date(F.col("date")).alias("post_date"),
        clean_text(F.col("content")).alias("clean_text"),
        F.coalesce(F.col("source_label"), F.lit("")).alias("source"),
        "hashtags",
    )


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    posts = cleaned_posts(_posts(spark, folder))
    scores = ops.sentiment_scores(posts, read_table(spark, folder, "lexicon"), KEY)
    return posts.join(scores, KEY)


def post_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's calendar date at its own offset."""
    return _posts(spark, folder).select(KEY, written_date(F.col("date")).alias("post_date"))


def clean_text_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's text without links, mentions, hashtags and non-letters, lower-cased."""
    return _posts(spark, folder).select(KEY, clean_text(F.col("content")).alias("clean_text"))


def sentiment_score(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon compound score of each post."""
    posts = _posts(spark, folder).select(KEY, clean_text(F.col("content")).alias("clean_text"))
    return ops.sentiment_scores(posts, read_table(spark, folder, "lexicon"), KEY)


def viral_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that others spread: direct and total retweets, levels of retweeting, and the post's own sentiment."""
    posts = _posts(spark, folder)
    reach = spread_of_posts(retweet_sources(posts))
    origins = posts.join(reach.select(KEY), KEY, "left_semi").select(KEY, clean_text(F.col("content")).alias("clean_text"))
    return reach.join(ops.sentiment_scores(origins, read_table(spark, folder, "lexicon"), KEY), KEY)


def daily_sentiment_table(scored: DataFrame) -> DataFrame:
    return scored.groupBy("post_date").agg(F.count(F.lit(1)).alias("n"), F.avg("compound").alias("mean_compound"))


def daily_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and mean compound score per calendar date."""
    return daily_sentiment_table(_scored(spark, folder))


def sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean compound score per hour of day as written, and how far it lies from the mean of each post's own day.

    The second figure shows the daily rhythm without the days' highs and lows.
    Posts are first summed up per day and hour.
    """
    posts = _posts(spark, folder)
    scores = ops.sentiment_scores(posts.select(KEY, clean_text(F.col("content")).alias("clean_text")), read_table(spark, folder, "lexicon"), KEY)
    hour = F.substring(strip_ws(F.col("date")), 12, 2).cast("int")
    timed = posts.select(KEY, written_date(F.col("date")).alias("day"), hour.alias("hour")).join(scores, KEY)
    cells = timed.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("compound").alias("total"))
    whole_day = Window.partitionBy("day")
    shifted = cells.withColumn("shift", F.col("total") - F.col("n") * F.sum("total").over(whole_day) / F.sum("n").over(whole_day))
    total = F.sum("n")
    return shifted.groupBy("hour").agg(total.alias("n"), (F.sum("total") / total).alias("mean_compound"), (F.sum("shift") / total).alias("mean_shift"))


def sentiment_class(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, neutral or negative class of each post."""
    s = sentiment_score(spark, folder)
    return s.select(KEY, "compound", ops.sentiment_class(F.col("compound")).alias("class"))


def sentiment_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, mean compound and positive share per posting app."""
    s = _scored(spark, folder)
    return s.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("compound").alias("mean_compound"),
        F.avg((ops.sentiment_class(F.col("compound")) == "positive").cast("double")).alias("positive_share"),
    )


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most used hashtags."""
    return ops.hashtag_counts(_posts(spark, folder), 20)


def hashtag_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean sentiment per hashtag carried by at least 5 posts."""
    posts = _posts(spark, folder)
    scores = sentiment_score(spark, folder)
    return ops.hashtag_sentiment(posts, scores, KEY, 5)


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 most frequent non-stop words of the posts."""
    posts = _posts(spark, folder).select(clean_text(F.col("content")).alias("clean_text"))
    return ops.word_frequencies(posts, read_table(spark, folder, "stop_words"), 200)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Word and promoted word-pair counts of the posts."""
    posts = _posts(spark, folder).select(clean_text(F.col("content")).alias("clean_text"))
    return ops.collocations(posts, read_table(spark, folder, "stop_words"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's cleaned tokens without stop words."""
    posts = _posts(spark, folder).select(KEY, clean_text(F.col("content")).alias("clean_text"))
    return ops.remove_stop_words(posts, read_table(spark, folder, "stop_words"), KEY)


def sentiment_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's sentiment and rising words against the fourteen days before."""
    posts = cleaned_posts(_posts(spark, folder))
    scores = ops.sentiment_scores(posts, read_table(spark, folder, "lexicon"), KEY)
    tokens = ops.remove_stop_words(posts, read_table(spark, folder, "stop_words"), KEY)
    dates = posts.select(KEY, "post_date")
    words = tokens.select(KEY, F.explode(F.array_distinct("tokens")).alias("word")).join(dates, KEY)
    return find_surges(dates.join(scores, KEY), words)


def post_themes(spark: SparkSession, folder: str) -> DataFrame:
    """The discussion's themes by month: their main words and their share of the month's posts.

    Shares of a month add up to 1. Retweets count, as they are part of what is said.
    """
    posts = cleaned_posts(_posts(spark, folder))
    words = materialize(ops.remove_stop_words(posts, read_table(spark, folder, "stop_words"), KEY))
    # Single letters are left over from cleaning.
    words = words.select(KEY, F.filter("tokens", lambda t: F.length(t) > 1).alias("tokens"))
    themes, shares = find_themes(words, KEY, "tokens")
    months = posts.select(KEY, F.date_format("post_date", "yyyy-MM").alias("month"))
    monthly = shares.join(months, KEY).groupBy("month", "theme").agg(F.sum("share").alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("month"))
    return monthly.withColumn("share", F.col("posts") / total).join(themes, "theme").select("month", "theme", "words", "share", "posts")


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    """One post per distinct text, retweet prefixes ignored, with its copy count."""
    return ops.dedupe_posts(_posts(spark, folder), KEY)


def search_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 1000 posts mentioning 'vaccine'."""
    return ops.search_posts(_posts(spark, folder), ["vaccine"], 1000, KEY)


def sentiment_report_tables(posts: DataFrame, lexicon: DataFrame, stop_words: DataFrame, out_dir: str | None = None) -> dict[str, DataFrame]:
    """Daily sentiment, term frequencies and collocations of flattened posts.

    `posts` has post_id, date (a date), text and source, as the JSON-lines
    scan returns them. Scores and cleaned text are computed once and cached.
    """
    prepared = distinct_by(posts, KEY).select(KEY, F.col("date").alias("post_date"), clean_text(F.col("text")).alias("clean_text"))
    prepared = prepared.cache()
    scored = prepared.join(ops.sentiment_scores(prepared, lexicon, KEY), KEY)
    tables = {
        "daily_sentiment": daily_sentiment_table(scored).persist(),
        "terms": ops.word_frequencies(prepared, stop_words, 200).persist(),
        "collocations": ops.collocations(prepared, stop_words),
    }
    if out_dir:
        for name, table in tables.items():
            sinks.write_results(table, out_dir, name)
    return tables


def combine_sentiment_report(tables: dict[str, DataFrame]) -> DataFrame:
    daily = ranked(tables["daily_sentiment"], [F.asc("post_date")]).select(
        F.lit("daily").alias("summary"), F.date_format("post_date", "yyyy-MM-dd").alias("item"),
        F.col("mean_compound").alias("value"), F.col("n").cast("bigint").alias("n"), F.col("rank").cast("int"),
    )
    terms = tables["terms"].select(
        F.lit("term").alias("summary"), F.col("word").alias("item"), F.col("weight").alias("value"),
        F.col("count").cast("bigint").alias("n"), F.col("rank").cast("int"),
    )
    return daily.unionByName(terms)


def sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean sentiment and the most frequent terms, one row per (summary, item)."""
    raw = read_table(spark, folder, "posts")
    posts = raw.select(
        KEY, written_date(F.col("date")).alias("date"), F.col("content").alias("text"),
        F.col("user.username").alias("username"), F.coalesce(F.col("source_label"), F.lit("")).alias("source"),
    )
    tables = sentiment_report_tables(
        posts, read_table(spark, folder, "lexicon"), read_table(spark, folder, "stop_words"), run_folder(spark, "sentiment_report")
    )
    return combine_sentiment_report(tables)


# DuckDB SQL stating what the hashtag count returns.
HASHTAG_COUNTS_SQL = r"""
WITH p AS (SELECT DISTINCT ON (post_id) * FROM posts),
t AS (
  SELECT lower(regexp_replace(tag, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS hashtag
  FROM (SELECT unnest(hashtags) AS tag FROM p WHERE hashtags IS NOT NULL)
),
g AS (SELECT hashtag, count(*) AS count FROM t WHERE hashtag IS NOT NULL AND hashtag <> '' GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY count DESC, hashtag) AS rank FROM g)
SELECT hashtag, count, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 20
"""

_WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NOT_WS = r"[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_LETTER_OR_WS = r"[^a-zA-Z\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _clean_sql(expr: str) -> str:
    out = f"regexp_replace({expr}, 'http{_NOT_WS}+', '', 'g')"
    out = f"regexp_replace({out}, '@[A-Za-z0-9_]+', '', 'g')"
    out = f"regexp_replace({out}, '#[A-Za-z0-9_]+', '', 'g')"
    out = f"regexp_replace({out}, '{_LETTER_OR_WS}', '', 'g')"
    return f"regexp_replace(lower({out}), '^{_WS}+|{_WS}+$', '', 'g')"


def _tokens_sql(expr: str) -> str:
    return f"list_filter(regexp_split_to_array({expr}, '{_WS}+'), lambda t: length(t) > 0)"


CLEAN_TEXT_SQL = f"""
SELECT post_id, {_clean_sql('content')} AS clean_text FROM (SELECT DISTINCT ON (post_id) * FROM posts)
"""

POST_DATE_SQL = """
SELECT post_id, CAST(substr(date, 1, 10) AS DATE) AS post_date FROM (SELECT DISTINCT ON (post_id) * FROM posts)
"""

REMOVE_STOP_WORDS_SQL = f"""
WITH s AS (SELECT list(word) AS words FROM stop_words)
SELECT post_id, list_filter({_tokens_sql(_clean_sql('content'))}, lambda t: NOT list_contains(s.words, t)) AS tokens
FROM (SELECT DISTINCT ON (post_id) * FROM posts), s
"""

WORD_FREQUENCIES_SQL = f"""
WITH p AS (SELECT {_tokens_sql(_clean_sql('content'))} AS toks FROM (SELECT DISTINCT ON (post_id) * FROM posts)),
w AS (SELECT unnest(toks) AS word FROM p),
c AS (SELECT word, count(*) AS count FROM w WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop_words) GROUP BY 1),
f AS (
  SELECT CASE WHEN c.word LIKE '%s' AND c.word NOT LIKE '%ss' AND s.word IS NOT NULL THEN s.word ELSE c.word END AS word, c.count
  FROM c LEFT JOIN c s ON s.word = substr(c.word, 1, length(c.word) - 1)
),
g AS (SELECT word, sum(count) AS count FROM f GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY count DESC, word) AS rank FROM g)
SELECT word, CAST(count AS BIGINT) AS count, count / max(count) OVER () AS weight, CAST(rank AS INTEGER) AS rank
FROM k WHERE rank <= 200
"""

DEDUPE_POSTS_SQL = f"""
WITH p AS (
  SELECT post_id, regexp_replace(regexp_replace(content, '^RT @[A-Za-z0-9_]+: ', ''), '^{_WS}+|{_WS}+$', '', 'g') AS text_key,
         CAST(date AS TIMESTAMPTZ) AS instant
  FROM (SELECT DISTINCT ON (post_id) * FROM posts)
)
SELECT arg_min(post_id, (instant, post_id)) AS post_id, text_key, count(*) AS copies FROM p GROUP BY text_key
"""

SEARCH_POSTS_SQL = """
WITH p AS (SELECT *, CAST(date AS TIMESTAMPTZ) AS instant FROM (SELECT DISTINCT ON (post_id) * FROM posts)
           WHERE contains(lower(content), 'vaccine')),
k AS (SELECT post_id, date, content, row_number() OVER (ORDER BY instant DESC, post_id) AS rank FROM p)
SELECT post_id, date, content, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 1000
"""


def _sentiment_steps_sql() -> str:
    steps = []
    prev = "v0"
    for d, weight in ((1, 1.0), (2, 0.95), (3, 0.9)):
        after = {1: "tok", 2: "p1", 3: "p2"}[d]
        gate = f"({prev} <> 0 AND p{d} IS NOT NULL AND coalesce(k{d}, '') <> 'word')"
        boosted = f"CASE WHEN {gate} AND k{d} = 'booster' THEN {prev} + w{d} * sign({prev}) * {weight} ELSE {prev} END"
        steps.append(
            f"s{d} AS (SELECT *, CASE WHEN {gate.replace(prev, 'b' + str(d))} AND p{d} = 'never' AND {after} IN ('so', 'this') THEN b{d} * 1.25 "
            f"WHEN {gate.replace(prev, 'b' + str(d))} AND k{d} = 'negation' THEN b{d} * -0.74 ELSE b{d} END AS v{d} "
            f"FROM (SELECT *, {boosted} AS b{d} FROM {'s' + str(d - 1) if d > 1 else 'x'}))"
        )
        prev = f"v{d}"
    return ",\n".join(steps)


# DuckDB SQL stating the lexicon sentiment rules, one compound per post.
SENTIMENT_SCORE_SQL = f"""
WITH p AS (
  SELECT post_id, list_filter({_tokens_sql(_clean_sql('content'))}, lambda t: length(t) >= 2) AS t
  FROM (SELECT DISTINCT ON (post_id) * FROM posts)
),
e AS (SELECT post_id, t, generate_subscripts(t, 1) AS i FROM p),
y AS (
  SELECT post_id, i, t[i] AS tok, CASE WHEN i > 1 THEN t[i - 1] END AS p1, CASE WHEN i > 2 THEN t[i - 2] END AS p2,
         CASE WHEN i > 3 THEN t[i - 3] END AS p3, t[i + 1] AS nxt, coalesce(list_position(t, 'but'), 0) AS but
  FROM e
),
x AS (
  SELECT y.*, CASE WHEN l0.kind = 'word' AND NOT (tok = 'kind' AND coalesce(nxt, '') = 'of') THEN l0.valence ELSE 0.0 END AS v0,
         l1.kind AS k1, l1.valence AS w1, l2.kind AS k2, l2.valence AS w2, l3.kind AS k3, l3.valence AS w3
  FROM y LEFT JOIN lexicon l0 ON l0.token = y.tok LEFT JOIN lexicon l1 ON l1.token = y.p1
         LEFT JOIN lexicon l2 ON l2.token = y.p2 LEFT JOIN lexicon l3 ON l3.token = y.p3
),
{_sentiment_steps_sql()},
f AS (
  SELECT post_id, CASE WHEN but > 0 AND i < but THEN v3 * 0.5 WHEN but > 0 AND i > but THEN v3 * 1.5 ELSE v3 END AS v FROM s3
),
s AS (SELECT p.post_id, coalesce(sum(f.v), 0.0) AS s FROM p LEFT JOIN f ON f.post_id = p.post_id GROUP BY p.post_id)
SELECT post_id, round(s / sqrt(s * s + 15.0), 4) AS compound FROM s
"""

SENTIMENT_CLASS_SQL = f"""
WITH c AS ({SENTIMENT_SCORE_SQL})
SELECT post_id, compound, CASE WHEN compound >= 0.05 THEN 'positive' WHEN compound <= -0.05 THEN 'negative' ELSE 'neutral' END AS class
FROM c
"""

DAILY_SENTIMENT_SQL = f"""
WITH c AS ({SENTIMENT_SCORE_SQL}), p AS (SELECT DISTINCT ON (post_id) * FROM posts)
SELECT CAST(substr(p.date, 1, 10) AS DATE) AS post_date, count(*) AS n, avg(c.compound) AS mean_compound
FROM p JOIN c USING (post_id) GROUP BY 1
"""

SENTIMENT_BY_SOURCE_SQL = f"""
WITH c AS ({SENTIMENT_SCORE_SQL}), p AS (SELECT DISTINCT ON (post_id) * FROM posts)
SELECT coalesce(p.source_label, '') AS source, count(*) AS n, avg(c.compound) AS mean_compound,
       avg(CASE WHEN c.compound >= 0.05 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM p JOIN c USING (post_id) GROUP BY 1
"""

HASHTAG_SENTIMENT_SQL = f"""
WITH c AS ({SENTIMENT_SCORE_SQL}), p AS (SELECT DISTINCT ON (post_id) * FROM posts),
t AS (
  SELECT DISTINCT post_id, lower(regexp_replace(tag, '^{_WS}+|{_WS}+$', '', 'g')) AS hashtag
  FROM (SELECT post_id, unnest(hashtags) AS tag FROM p WHERE hashtags IS NOT NULL)
)
SELECT hashtag, count(*) AS n, avg(c.compound) AS mean_compound
FROM t JOIN c USING (post_id) WHERE hashtag IS NOT NULL AND hashtag <> '' GROUP BY 1 HAVING count(*) >= 5
"""

SENTIMENT_SURGES_SQL = f"""
WITH c AS ({SENTIMENT_SCORE_SQL}),
p AS (SELECT DISTINCT ON (post_id) post_id, CAST(substr(date, 1, 10) AS DATE) AS day FROM posts),
s AS (SELECT p.day, CAST(round(c.compound * 10000) AS HUGEINT) AS x, c.compound FROM p JOIN c USING (post_id)),
d AS (SELECT day, count(*) AS n, avg(compound) AS mean FROM s GROUP BY day),
b AS (
  SELECT d.day, count(*) AS n, sum(x) AS total, count(*) * sum(x * x) - sum(x) * sum(x) AS spread
  FROM d JOIN s ON s.day BETWEEN d.day - 14 AND d.day - 1 GROUP BY d.day
),
w AS (SELECT DISTINCT p.day, t.post_id, unnest(t.tokens) AS word FROM ({REMOVE_STOP_WORDS_SQL}) t JOIN p USING (post_id)),
k AS (SELECT day, word, count(*) AS n FROM w GROUP BY ALL),
r AS (
  SELECT k.day, k.word, k.n * any_value(b.n) - coalesce(sum(o.n), 0) * any_value(d.n) AS rise
  FROM k JOIN b ON b.day = k.day JOIN d ON d.day = k.day LEFT JOIN k o ON o.word = k.word AND o.day BETWEEN k.day - 14 AND k.day - 1
  GROUP BY k.day, k.word, k.n
),
t AS (
  SELECT day, list(word ORDER BY rise DESC, word) AS words
  FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, word) AS place FROM r WHERE rise > 0) WHERE place <= 5 GROUP BY day
)
SELECT d.day AS date, d.n, d.mean AS mean_compound, d.mean - b.total / b.n / 10000 AS change,
       CASE WHEN b.spread > 0 THEN (d.mean - b.total / b.n / 10000) * sqrt(d.n) / (sqrt(b.spread) / b.n / 10000) END AS surprise,
       CASE WHEN b.n > 0 THEN coalesce(t.words, []) END AS words
FROM d LEFT JOIN b USING (day) LEFT JOIN t USING (day)
"""
