"""Exact search for the largest inner products, with vectors bucketed by length.

|q||c| bounds the product of q and c, so long vectors are searched first and a
bucket of short ones is often out of reach. For every query and bucket, the best
products known so far give a threshold for the cosine that a vector there would
need. If it is high, one coordinate of the direction already tells most vectors
apart; if not, a bound on the length is cheaper. What passes is multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import blocks_for, written
from quarry.sources.tables import read_table

BUCKET_ROWS = 4096
QUERY_ROWS = 1024
# From this cosine on, a coordinate's range prunes more than it costs.
COORDINATE_COSINE = 0.8
BLOCK = "ids binary, rows binary, width int, longest double"


def _norms(rows: np.ndarray) -> np.ndarray:
    wide = rows.astype(np.float64)
    return np.sqrt(np.einsum("ij,ij->i", wide, wide))


def _pack(most: int):
    """Vectors in the order they come to blocks of `most` rows; shorter vectors are padded with zeros."""

    def block(ids: list, vectors: list) -> pa.RecordBatch:
        rows = np.zeros((len(ids), max(map(len, vectors))), dtype=np.int64)
        for i, v in enumerate(vectors):
            rows[i, : len(v)] = v
        columns = [[np.array(ids, dtype=np.int64).tobytes()], [rows.tobytes()], pa.array([rows.shape[1]], pa.int32()), [float(_norms(rows).max())]]
        return pa.record_batch([pa.array(c) if isinstance(c, list) else c for c in columns], names=["ids", "rows", "width", "longest"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            values = batch["vector"]
            flat, at = values.values.to_numpy(), values.offsets.to_numpy()
            for i, number in enumerate(batch["id"].to_pylist()):
                ids.append(number)
                vectors.append(flat[at[i] : at[i + 1]])
                if len(ids) == most:
                    yield block(ids, vectors)
                    ids, vectors = [], []
        if ids:
            yield block(ids, vectors)

    return run


def _unpack(ids: bytes, rows: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, dtype=np.int64)
    return numbers, np.frombuffer(rows, dtype=np.int64).reshape(len(numbers), width)


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products, cut to the range of 64 bits."""
    width = min(queries.shape[1], rows.shape[1])
    a, b = queries[:, :width], rows[:, :width]
    if not width or not len(a) or not len(b):
        return np.zeros((len(a), len(b)), dtype=np.int64)
    largest = max(float(np.abs(a.astype(np.float64)).max()), 1.0) * max(float(np.abs(b.astype(np.float64)).max()), 1.0) * width
    if largest < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller numbers."""
    at = np.arange(len(ids))
    if len(ids) > k:
        at = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
    return at[np.lexsort((ids[at], ~scores[at]))][:k]


def thresholds(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """For each query a score that k of these rows reach; the lowest number if they are too few."""
    found = np.full(len(queries), np.iinfo(np.int64).min)
    for i in range(0, len(queries), 256):
        scores = products(queries[i : i + 256], rows)
        for j, line in enumerate(scores):
            line = line[ids != query_ids[i + j]]
            if len(line) >= k:
                found[i + j] = np.partition(line, len(line) - k)[len(line) - k]
    return found


def search_bucket(query_ids, queries, floors, ids, rows, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per query (numbers, row numbers, scores) of up to k rows that reach its floor."""
    lengths, bucket = _norms(queries), _norms(rows)
    order = np.argsort(-bucket, kind="stable")
    ids, rows, bucket = ids[order], rows[order], bucket[order]
    slack = 1e-9 * (1 + np.abs(floors.astype(np.float64)))
    with np.errstate(divide="ignore", invalid="ignore"):
        need = np.where(floors > 0, (floors - slack) / lengths, 0.0)
        cosine = np.where(floors > 0, need / bucket[0], 0.0)
    reach = np.searchsorted(-bucket, -need, side="right")
    by_coordinate = (cosine > COORDINATE_COSINE) & (cosine <= 1) & (reach > 0)
    by_length = np.flatnonzero(~by_coordinate & (reach > 0))
    out = []

    def keep(q: int, among: np.ndarray, scores: np.ndarray) -> None:
        good = (scores >= floors[q]) & (ids[among] != query_ids[q])
        among, scores = among[good], scores[good]
        top = _best(ids[among], scores, k)
        out.append((np.full(len(top), query_ids[q]), ids[among[top]], scores[top]))

    by_length = by_length[np.argsort(reach[by_length])]
    for i in range(0, len(by_length), 256):
        part = by_length[i : i + 256]
        n = int(reach[part].max())
        for q, scores in zip(part, products(queries[part], rows[:n])):
            keep(q, np.arange(n), scores)
    width = min(queries.shape[1], rows.shape[1])
    if by_coordinate.any():
        directions = rows[:, :width] / np.maximum(bucket, 1e-300)[:, None]
    for q in np.flatnonzero(by_coordinate):
        direction = queries[q, :width] / lengths[q]
        f = int(np.abs(direction).argmax())
        middle = direction[f] * cosine[q]
        spread = np.sqrt(max(0.0, (1 - cosine[q] ** 2) * (1 - direction[f] ** 2))) + 1e-6
        edge = directions[: reach[q], f]
        # A cosine above the threshold only narrows the range towards the direction itself.
        low, high = min(middle, direction[f]) - spread, max(middle, direction[f]) + spread
        among = np.flatnonzero((edge >= low) & (edge <= high))
        keep(q, among, products(queries[q : q + 1], rows[among])[0])
    return out


def scaled(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(wide, lambda x: F.floor(x * scale)))


def top_products(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each query the k vectors with the largest inner product: query_id, rank, number, score.

    Both tables hold integer vectors (array<bigint>). Ties go to the smaller
    number. A vector never meets a query with its own number. Rows without a
    number or vector take no part; vectors of different lengths count as padded
    with zeros. Queries go against the vectors in blocks. A block of queries is
    sent only to buckets with vectors long enough for one of them.
    """
    named = lambda df: df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).dropna()
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    parts = blocks_for(named(vectors).count(), BUCKET_ROWS)
    sorted_rows = named(vectors).withColumn("length", length).repartitionByRange(parts, F.desc("length")).sortWithinPartitions(F.desc("length"), "id")
    # However the rows were spread, buckets are full: each one returns up to k rows for a query.
    sorted_rows = sorted_rows.coalesce(parts)
    packed = sorted_rows.select("id", "vector").mapInArrow(_pack(BUCKET_ROWS), BLOCK)
    packed = written(packed.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    number = F.row_number().over(Window.orderBy(F.desc("longest"), "block")) - 1
    buckets = packed.join(packed.select("block", number.alias("bucket")), "block")
    count = packed.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    longest = packed.orderBy(F.desc("longest")).select("ids", "rows", "width").first()
    seed = (bytes(longest["ids"]), bytes(longest["rows"]), longest["width"])

    def set_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, rows = _unpack(row["ids"], row["rows"], row["width"])
                floors = thresholds(ids, rows, *_unpack(*seed), k)
                with np.errstate(divide="ignore", invalid="ignore"):
                    need = np.where(floors > 0, floors * (1 - 1e-9) / _norms(rows), 0.0).min()
                yield pa.record_batch(
                    [[row["ids"]], [row["rows"]], pa.array([row["width"]], pa.int32()), [floors.tobytes()], [float(need)]],
                    names=["q_ids", "q_rows", "q_width", "floors", "need"],
                )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                asked = _unpack(row["q_ids"], row["q_rows"], row["q_width"])
                found = search_bucket(*asked, np.frombuffer(row["floors"], dtype=np.int64), *_unpack(row["ids"], row["rows"], row["width"]), k)
                if found:
                    yield pa.record_batch([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    asked = named(queries).mapInArrow(_pack(QUERY_ROWS), BLOCK).mapInArrow(set_floors, "q_ids binary, q_rows binary, q_width int, floors binary, need double")
    asked = written(asked.withColumn("q_block", F.monotonically_increasing_id()), "query-blocks")
    # Only the numbers of blocks meet at first; vectors follow where they are needed.
    pairs = asked.select("q_block", "need", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("bucket"))
    pairs = pairs.join(buckets.select("bucket", "longest"), "bucket").filter("longest >= need").select("q_block", "bucket")
    meetings = pairs.join(asked, "q_block").join(buckets, "bucket").select("q_ids", "q_rows", "q_width", "floors", "ids", "rows", "width")
    found = meetings.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id"), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)
