"""Mixing sources to target weights by weighted fair queueing.

Documents are shuffled within their source. Each gets a virtual finish time: the
words its source has sent by then, divided by the source's weight. A source may
be sent more than once, so each document has one finish time per pass. Taking
all of them in the order of finish times until the budget is full serves every
source in proportion to its weight, and passes on what an exhausted one leaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import keyed_hash
from quarry.llm.common import KEY, key_columns, own_id, written
from quarry.llm.words import BREAK_PATTERN
from quarry.sources.tables import read_table

WEIGHTS = (3, 1, 2)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, BREAK_PATTERN), "")), F.lit(0)).cast("bigint")


def running_total(df: DataFrame, value: str, by: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """df with the sum of value up to and including each row, in the given order within by.

    Rows are range-partitioned, summed up within each part, and shifted by the
    totals of the parts before, so a group that holds most rows is still spread.
    """
    dealt = df.repartitionByRange(*by, *order).withColumn("part", F.spark_partition_id())
    dealt = written(dealt, "running")
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*by, "part").agg(F.sum(value).alias("total"))
    shifts = totals.select(*by, "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy(*by, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = dealt.withColumn("inner", F.sum(value).over(within))
    same = [summed[c].eqNullSafe(shifts[c]) for c in [*by, "part"]]
    on = same[0]
    for s in same[1:]:
        on = on & s
    return summed.join(shifts, on).select(*[summed[c] for c in df.columns], (F.col("inner") + F.col("shift")).alias(name))


def source_targets(sizes: DataFrame, share: float, passes: int, weights: Sequence[float]) -> DataFrame:
    """sizes(source, source_size) with weight and target.

    Weights repeat over the sources in code point order, null last. Targets add
    up to `share` times all sizes; none exceeds `passes` times its source, and
    the excess goes to the others by weight. One row per source meets in a
    window, never the documents.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = sizes.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights))))).withColumn("most", passes * F.col("source_size"))
    # Sources fill up in the order of most / weight; the level is where the rest of the budget is used up.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    level = F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", "weight", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    share: float = 1.5,
    passes: int = 2,
    weights: Sequence[float] = WEIGHTS,
    seed: int = 42,
) -> DataFrame:
    """How often the mix takes each document, so that sources come out at their targets.

    Returns per row: key columns, number, size in words, source_size, target and
    copies (0 to passes). Null texts have size 0, a null source is a source of
    its own, and repeated rows are each a document. The shuffle depends on the
    seed and the documents alone, so reruns agree.
    """
    rows = docs.select(*key_columns(id_col, text_col), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = rows.withColumn("draw", keyed_hash(seed, "mix", *[F.col(k) for k in KEY]))
    queued = written(running_total(rows, "size", ["source"], ["draw", *KEY], "sent"), "queued")
    sizes = queued.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, share, passes, weights), "targets")
    timed = queued.join(targets, queued["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    turns = F.transform(
        F.sequence(F.lit(0), F.lit(passes - 1)),
        lambda turn: F.struct(((F.col("sent") + turn * F.col("source_size")) / F.col("weight")).alias("finish"), "draw", *KEY, turn.alias("turn")),
    )
    timed = written(timed.withColumn("turns", turns), "timed")
    line = running_total(timed.select("size", F.explode("turns").alias("turn")), "size", [], ["turn"], "total")
    budget = targets.agg(F.sum("source_size").alias("words")).first()["words"] or 0
    last = line.filter(F.col("total") <= share * budget).agg(F.max("turn").alias("turn")).first()["turn"]
    copies = F.lit(0)
    if last is not None:
        kinds = {f.name: f.dataType for f in line.schema["turn"].dataType.fields}
        end = F.struct(*[F.lit(last[name]).cast(kind).alias(name) for name, kind in kinds.items()])
        copies = F.size(F.filter("turns", lambda turn: turn <= end))
    return timed.select(*KEY, own_id(id_col), "source", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: docs with each row as often as mix_sources takes it.

    Of rows repeated exactly, the mix may take some once more than the others.
    Such rows are numbered within each part of the table, so a group of them
    that holds much of it is spread, and as many as the mix asks for get the
    additional copy. All columns stay, whatever their names.
    """
    group = [*KEY, "key_source"]
    taken = mix_sources(docs, id_col, text_col, source_col, **options).withColumn("key_source", F.xxhash64("source"))
    taken = taken.groupBy(*group).agg(F.floor(F.avg("copies")).alias("copies"), F.sum("copies").alias("all"), F.count("*").alias("rows"))
    taken = written(taken.select(*group, "copies", (F.col("all") - F.col("copies") * F.col("rows")).alias("more")), "copies")
    keys = [*key_columns(id_col, text_col), F.xxhash64(source_col).alias("key_source")]
    # One group per source and pass at most is split between two numbers of copies.
    split = taken.filter("more > 0").select(*group, "more")
    parts = docs.select(*keys, F.spark_partition_id().alias("part")).join(split, group).groupBy(*group, "part", "more").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.lit(0), F.least("n", F.col("more") - F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    extra = written(parts.select(*group, "part", left.alias("extra")).filter("extra > 0"), "additional-copies")
    keyed = docs.select(F.struct("*").alias("row"), *keys, F.spark_partition_id().alias("part"))
    once_more = keyed.join(extra, [*group, "part"])
    nth = F.row_number().over(Window.partitionBy(*group, "part").orderBy(F.lit(0)))
    once_more = once_more.withColumn("nth", nth).filter("nth <= extra").select("row")
    several = keyed.join(taken.filter("copies > 0"), group).select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return several.select("row").union(once_more).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Size, source, target and words taken of every document in the weighted mix."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
