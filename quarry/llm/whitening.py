"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

X holds the centred vectors as rows, spread over the cluster in blocks. Each step
multiplies X by a direction v and the outcome u by X transposed, which adds one
row to a small bidiagonal matrix with the singular values of X. Directions and
outcomes are orthogonalised against all earlier ones. An outcome has as many
entries as there are vectors, so it is never stored: it is known by the direction
it came from, and its product with an earlier outcome follows from what that one
gave when it was multiplied by X transposed. A step is therefore one pass over
the blocks, and the driver holds only vectors of the embeddings' width.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import written

BLOCK_ROWS = 8192
# Tasks of a pass, and so the partial sums that reach the driver: this many times the width.
MOST_TASKS = 4096
# A triplet counts as found when its residual is this small against the largest singular value.
CONVERGED = 1e-14
# Directions that deviate less than this, against the largest deviation, are rounding errors.
NO_SPREAD = 1e-9
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Integer vectors to blocks of BLOCK_ROWS, shorter ones padded with zeros."""

    def block(ids: list, vectors: list) -> pa.RecordBatch:
        rows = np.zeros((len(ids), max(map(len, vectors))), dtype=np.int64)
        for i, v in enumerate(vectors):
            rows[i, : len(v)] = v
        return pa.record_batch([pa.array([ids], pa.list_(pa.int64())), pa.array([rows.tobytes()]), pa.array([rows.shape[1]], pa.int32())], names=["ids", "rows", "width"])

    ids, vectors = [], []
    for batch in batches:
        flat, at = batch["vector"].values.to_numpy(), batch["vector"].offsets.to_numpy()
        for i, number in enumerate(batch["id"].to_pylist()):
            ids.append(number)
            vectors.append(flat[at[i] : at[i + 1]])
            if len(ids) == BLOCK_ROWS:
                yield block(ids, vectors)
                ids, vectors = [], []
    if ids:
        yield block(ids, vectors)


def _matrix(row: dict, kind: type, width: int) -> np.ndarray:
    found = np.frombuffer(row["rows"], dtype=kind).reshape(len(row["ids"]), -1)
    return np.pad(found, ((0, 0), (0, width - found.shape[1])))


def _total(blocks: DataFrame, part: Callable[[dict], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of an array worked out from each; one row per task comes back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for i in range(len(batch)):
                one = part({name: batch[name][i].as_py() for name in batch.schema.names})
                found = one if found is None else found + one
        if found is not None:
            yield pa.record_batch([pa.array([found.tobytes()]), pa.array([found.dtype.str])], names=["sums", "kind"])

    sums = blocks.coalesce(MOST_TASKS).mapInArrow(run, "sums binary, kind string").collect()
    return np.sum([np.frombuffer(r["sums"], dtype=r["kind"]) for r in sums], axis=0)


def _centre(n: int, sums: np.ndarray):
    """Blocks of integers to blocks of deviations from the mean, with each row's exact squared deviation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # n * x - sum is exact, while x minus a rounded mean would lose the digits that x and the mean share.
                off = n * _matrix(row, np.int64, len(sums)) - sums
                if len(off) and float(np.square(off.astype(np.float64)).sum(axis=1).max()) < 2**62:
                    squares = np.einsum("ij,ij->i", off, off).tolist()
                else:
                    squares = [sum(int(v) ** 2 for v in r) for r in off]
                squares = [s if s < 2**63 else None for s in squares]
                yield pa.record_batch(
                    [pa.array([row["ids"]], pa.list_(pa.int64())), pa.array([squares], pa.list_(pa.int64())), pa.array([(off / n).tobytes()])],
                    names=["ids", "squares", "rows"],
                )

    return run


@dataclass
class Components:
    """Unit directions as columns, by falling deviation, and the variance along each."""

    directions: np.ndarray
    variances: np.ndarray


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X, up to `wanted`, and their right singular vectors as columns.

    multiply(c) gives X'(Xc) followed by |Xc|^2. Where the directions reached so
    far are closed under X'X, a fresh random one goes on, so repeated and zero
    singular values are found too.
    """
    rng = np.random.default_rng(seed)
    directions = np.zeros((width, 0))
    sources, returns = np.zeros((width, 0)), np.zeros((width, 0))  # u_i = X sources_i, returns_i = X'u_i
    alphas, betas = [], []

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - directions @ (directions.T @ v)
        return v

    def fresh() -> np.ndarray:
        v = orthogonal(rng.normal(size=width))
        return v / np.linalg.norm(v)

    following, largest = fresh(), 0.0
    while True:
        directions = np.column_stack([directions, following])
        source = following - (betas[-1] * sources[:, -1] if betas else 0.0)
        for _ in range(2):
            source = source - sources @ (returns.T @ source)
        product = multiply(source)
        alpha = math.sqrt(max(product[-1], 0.0))
        largest = max(largest, alpha)
        found = alpha > NO_SPREAD * 1e-3 * largest
        scale = 1 / alpha if found else 0.0
        alphas.append(alpha if found else 0.0)
        sources = np.column_stack([sources, source * scale])
        returns = np.column_stack([returns, product[:-1] * scale])
        steps = len(alphas)
        small = np.diag(alphas) + np.diag(betas, 1)
        left, values, right = np.linalg.svd(small)
        if steps == width:
            break
        rest = orthogonal(returns[:, -1] - alphas[-1] * following)
        beta = float(np.linalg.norm(rest))
        if steps >= 2 * wanted + 32 and (beta * np.abs(left[-1, :wanted]) <= CONVERGED * values[0]).all():
            break
        closed = beta <= NO_SPREAD * 1e-3 * largest
        betas.append(0.0 if closed else beta)
        following = fresh() if closed else rest / beta
    return values[:wanted], (directions @ right.T)[:, :wanted]


def principal_components(centred: DataFrame, n: int, width: int, wanted: int) -> Components:
    """The directions along which the rows of the blocks deviate most."""

    def multiply(c: np.ndarray) -> np.ndarray:
        def part(row: dict) -> np.ndarray:
            rows = _matrix(row, np.float64, width)
            u = rows @ c
            return np.append(u @ rows, u @ u)

        return _total(centred, part)

    values, directions = bidiagonalise(multiply, width, min(wanted, width))
    real = values > NO_SPREAD * values[0] if len(values) and values[0] > 0 else np.zeros(len(values), dtype=bool)
    directions = directions[:, real]
    heads = directions[np.abs(directions).argmax(axis=0), np.arange(directions.shape[1])] if real.any() else 1.0
    return Components(directions * np.sign(heads), values[real] ** 2 / n)


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Each vector along the main components of all, scaled to unit variance.

    vectors holds integer vectors (array<bigint>; topk.scaled makes them of
    embeddings). Returns a row per vector and component: number, component from 1
    by falling variance, n (vectors fitted), deviation (sum over dimensions of
    (n * x - sum of x)^2, exact; null beyond 64 bits), whitened, explained (share
    of all variance) and identity_error (largest entry of the whitened vectors'
    covariance minus the identity).

    Vectors that are null or hold nulls take no part. Shorter ones count as
    padded with zeros; repeated ones each count. Components without variance are
    left out, so equal vectors alone, or none, give no rows. A null number stays.
    n times a component must stay within 64 bits.
    """
    named = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    usable = named.filter("vector is not null and not exists(vector, x -> x is null)")
    blocks = written(usable.mapInArrow(_pack, "ids array<long>, rows binary, width int"), "vector-blocks")
    size = blocks.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0)).alias("n"), F.coalesce(F.max("width"), F.lit(0)).alias("width")).first()
    n, width = size["n"], size["width"]
    schema = f"{id_col} long, {RESULT}"
    if not n or not width:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _total(blocks, lambda row: _matrix(row, np.int64, width).sum(axis=0))
    centred = written(blocks.mapInArrow(_centre(n, sums), "ids array<long>, squares array<long>, rows binary"), "centred-blocks").persist()
    found = principal_components(centred, n, width, components)
    to_white = found.directions / np.sqrt(found.variances)
    count = to_white.shape[1]
    spread = float(_total(centred, lambda row: np.array([np.square(_matrix(row, np.float64, width)).sum()]))[0]) / n
    error = 0.0
    if count:

        def products(row: dict) -> np.ndarray:
            white = _matrix(row, np.float64, width) @ to_white
            return (white.T @ white).ravel()

        error = float(np.abs(_total(centred, products).reshape(count, count) / n - np.eye(count)).max())
    centred.unpersist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist() if count else []:
                white = _matrix(row, np.float64, width) @ to_white
                each = pa.array(np.repeat(np.arange(len(white)), count))
                yield pa.record_batch(
                    [
                        pa.array(row["ids"], pa.int64()).take(each),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(white))),
                        pa.array(np.full(white.size, n)),
                        pa.array(row["squares"], pa.int64()).take(each),
                        pa.array(white.ravel()),
                        pa.array(np.tile(found.variances / spread, len(white))),
                        pa.array(np.full(white.size, error)),
                    ],
                    names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return centred.mapInArrow(project, schema)
