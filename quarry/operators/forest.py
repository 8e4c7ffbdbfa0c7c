"""Random forests of binary Gini trees, grown by Spark jobs over any number of rows.

Values are cut into bins once, and each task keeps its rows as one packed shard.
At every level the tasks count their rows by node, feature and bin; a shuffle adds
the counts up and finds each node's best split, so only splits reach the driver.
A node that few rows reach is handed over: its rows meet in one task, which grows
the rest of that branch. Branches of large forests stay a distributed table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize

# Rows per shard, and the shards that smaller tables are cut into to keep cores busy.
SHARD_ROWS = 1_000_000
FEW_SHARDS = 24
SMALLEST_SHARD = 20_000
# Bins are cut at the quantiles of about so many rows, taken at even steps.
CUT_FROM_ROWS = 50_000
# What lies under a node that at most so many rows reach is grown in one task.
BRANCH_ROWS = 50_000
# Rows are sent to such a task only if it saves more than so many passes over the table.
FEW_LEVELS = 3
NO_LIMIT = 1 << 30
# Nodes whose counts are sent in one row, and rows that a task follows down a tree at once.
NODES_AT_ONCE = 64
ROWS_AT_ONCE = 1 << 14
# A larger forest stays distributed.
DRIVER_NODES = 2_000_000
# How often a bootstrap sample holds a row, by a random number below 65,536.
TIMES_DRAWN = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(9)]), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)

NODE_TYPES = {"feature": np.int32, "cut": np.uint8, "child": np.int32, "share": np.float64}
LEAF_CUT = 255


@dataclass
class Nodes:
    """Trees in flat arrays: a row goes on to child, or to the node after it if its bin of feature is above cut.

    A leaf's child is itself. share is the weight of label 1 among a node's rows.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    share: np.ndarray

    @classmethod
    def leaves(cls, first: int, share: np.ndarray) -> Nodes:
        n = len(share)
        return cls(np.zeros(n, np.int32), np.full(n, LEAF_CUT, np.uint8), np.arange(first, first + n, dtype=np.int32), share)

    def joined(self, other: Nodes) -> Nodes:
        return Nodes(*[np.concatenate([getattr(self, name), getattr(other, name)]) for name in NODE_TYPES])

    def reached(self, bins: np.ndarray, at: np.ndarray, start: int) -> np.ndarray:
        """The leaf that each row `at` of the bins (features by rows) comes to from node start."""
        flat, width = bins.reshape(-1), bins.shape[1]
        row_of = self.feature * np.int64(width)
        found = np.empty(len(at), np.int64)
        for first in range(0, len(at), ROWS_AT_ONCE):
            some = at[first : first + ROWS_AT_ONCE]
            node, before = np.full(len(some), start), None
            while before is None or not np.array_equal(node, before):
                before = node
                node = self.child.take(before) + (flat.take(row_of.take(before) + some) > self.cut.take(before))
            found[first : first + ROWS_AT_ONCE] = node
        return found

    def split(self, where: np.ndarray, feature: np.ndarray, cut: np.ndarray, shares: np.ndarray) -> Nodes:
        """The nodes with two new leaves under each node in where; shares holds theirs in turn."""
        first = len(self.child)
        self.feature[where], self.cut[where] = feature, cut
        self.child[where] = first + 2 * np.arange(len(where))
        return self.joined(Nodes.leaves(first, shares))

    def packed(self) -> dict[str, bytes]:
        return {name: getattr(self, name).tobytes() for name in NODE_TYPES}

    @classmethod
    def unpacked(cls, row) -> Nodes:
        return cls(*[np.frombuffer(row[name], kind).copy() for name, kind in NODE_TYPES.items()])


def _matrix(values: pa.Array) -> np.ndarray:
    """Equally long arrays as the rows of a matrix; nulls become NaN."""
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(values), -1)


def _binned(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """Bin numbers, features by rows."""
    return np.stack([np.searchsorted(c, values[:, i]).astype(np.uint8) for i, c in enumerate(cuts)])


def _choose_cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Where a feature is cut: between its distinct values if they are few, else at its quantiles."""
    known = np.sort(values[np.isfinite(values)])
    distinct = np.unique(known)
    if len(distinct) > max_bins:
        at = np.unique(np.searchsorted(distinct, known[np.arange(1, max_bins) * len(known) // max_bins]))
        at = at[at < len(distinct) - 1]
        return (distinct[at] + distinct[at + 1]) / 2
    return (distinct[:-1] + distinct[1:]) / 2


def _candidates(seed: list[int], nodes: int, width: int) -> np.ndarray:
    """Features tried at each node: as many as the square root of their number, drawn anew for each."""
    return np.random.default_rng(seed).random((nodes, width)).argsort(axis=1)[:, : math.ceil(math.sqrt(width))]


def _counts(bins, at, slot, tried, label, weight, max_bins: int) -> np.ndarray:
    """Weight by (node, tried feature, bin, label) of the rows `at`, whose nodes are numbered by slot."""
    flat, width = bins.reshape(-1), bins.shape[1]
    cell = slot * (2 * max_bins) + label.take(at)
    found = np.empty((len(tried), tried.shape[1], max_bins, 2))
    for i, features in enumerate(tried.T):
        index = cell + 2 * flat.take((features * width).take(slot) + at).astype(np.int64)
        found[:, i] = np.bincount(index, weight, len(tried) * max_bins * 2).reshape(-1, max_bins, 2)
    return found


def _best_splits(counts: np.ndarray, tried: np.ndarray):
    """feature, cut, decrease of weighted Gini impurity (0: no use), and label weights on the left and in all, by node."""
    below = counts.cumsum(axis=2)
    total, left = below[:, :, -1:], below[:, :, :-1]

    def purity(c):
        return (c[..., 0] ** 2 + c[..., 1] ** 2) / np.maximum(c[..., 0] + c[..., 1], 1e-300)

    gain = (purity(left) + purity(total - left) - purity(total)).reshape(len(counts), -1)
    best, node = gain.argmax(axis=1), np.arange(len(counts))
    place, cut = np.divmod(best, left.shape[2])
    gain, total = gain[node, best], total[node, place, 0]
    return tried[node, place], cut, np.where(gain > 1e-9 * total.sum(axis=1), gain, 0.0), left[node, place, cut], total


def _share(weights: np.ndarray) -> np.ndarray:
    return weights[..., 1] / np.maximum(weights.sum(axis=-1), 1e-300)


def _grow(bins, label, weight, seed: list[int], max_bins: int, levels: int = NO_LIMIT) -> tuple[Nodes, np.ndarray]:
    """A whole branch of at most so many levels over rows that fit in a task, and the impurity decrease by feature."""
    gains = np.zeros(len(bins))
    nodes = Nodes.leaves(0, _share(np.bincount(label, weight, 2)[None]))
    at, slot, open_nodes = np.arange(len(label)), np.zeros(len(label), np.int64), np.zeros(1, np.int64)
    level = 0
    while len(open_nodes) and level < levels:
        tried = _candidates([*seed, level], len(open_nodes), len(bins))
        feature, cut, gain, left, total = _best_splits(_counts(bins, at, slot, tried, label, weight[at], max_bins), tried)
        useful = np.flatnonzero(gain)
        sides = np.stack([left, total - left], axis=1)[useful].reshape(-1, 2)
        np.add.at(gains, feature[useful], gain[useful])
        first = len(nodes.child)
        nodes = nodes.split(open_nodes[useful], feature[useful], cut[useful], _share(sides))
        mixed = np.flatnonzero(sides.min(axis=1) > 0)
        # Rows go on to the sides that hold both labels.
        number, new_slot = np.full(len(open_nodes), -1), np.full(len(sides) + 1, -1)
        number[useful], new_slot[mixed] = np.arange(len(useful)), np.arange(len(mixed))
        right = bins[feature[slot], at] > cut[slot]
        slot = new_slot[np.where(number[slot] >= 0, 2 * number[slot] + right, -1)]
        at, slot = at[slot >= 0], slot[slot >= 0]
        open_nodes, level = first + mixed, level + 1
    return nodes, gains


@dataclass
class Forest:
    """A fitted forest. Trees start at nodes 0, 1, ...; branches, if any, hold what lies under some of the nodes."""

    trees: int
    cuts: list[np.ndarray]
    nodes: Nodes
    importances: np.ndarray
    branches: DataFrame | None = None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a forest that is held as a whole as a table of one row."""
        row = (self.trees, [c.tolist() for c in self.cuts], self.importances.tolist(), *self.nodes.packed().values())
        spark.createDataFrame([row], f"trees int, cuts array<array<double>>, importances array<double>, {PACKED}").coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        row = spark.read.parquet(path).first()
        return cls(row["trees"], [np.array(c) for c in row["cuts"]], Nodes.unpacked(row), np.array(row["importances"]))

    def probability(self, features: Column) -> Column:
        """Mean share of label 1 over the trees, as an expression, for a forest that is held as a whole."""
        trees, cuts, nodes = self.trees, self.cuts, self.nodes

        def score(values: pa.Array) -> pa.Array:
            bins = _binned(_matrix(values), cuts)
            at = np.arange(len(values))
            return pa.array(sum((nodes.share[nodes.reached(bins, at, tree)] for tree in range(trees)), np.zeros(len(at))) / trees)

        return F.arrow_udf(score, "double")(features.cast("array<double>"))

    def score(self, rows: DataFrame, keep: list[str], features: str = "features") -> DataFrame:
        """The kept columns and probability. Rows of a distributed forest are sent to the branches that they reach."""
        if self.branches is None:
            return rows.select(*keep, self.probability(F.col(features)).alias("probability"))
        trees, cuts, nodes = self.trees, self.cuts, self.nodes
        numbered = materialize(rows.select(*keep, F.col(features).cast("array<double>").alias("__values"), F.monotonically_increasing_id().alias("__row")))

        def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins, number = _binned(_matrix(batch["__values"]), cuts), batch["__row"].to_numpy()
                for tree in range(trees):
                    found = []
                    for node, at in _by_node(nodes.reached(bins, np.arange(len(number)), tree)):
                        found.append({"node": node, "share": nodes.share[node], "rows": number[at].tobytes(), "bins": bins[:, at].tobytes()})
                    yield pa.RecordBatch.from_pylist(found, schema=sent)

        def follow(asked: pa.Table, branch: pa.Table) -> pa.Table:
            under = Nodes.unpacked(branch.to_pylist()[0]) if len(branch) else None
            found = [np.zeros(0, np.int64)], [np.zeros(0)]
            for pack in asked.to_pylist():
                number = np.frombuffer(pack["rows"], np.int64)
                bins = np.frombuffer(pack["bins"], np.uint8).reshape(-1, len(number))
                found[0].append(number)
                found[1].append(under.share[under.reached(bins, np.arange(len(number)), 0)] if under else np.full(len(number), pack["share"]))
            return pa.table({"__row": np.concatenate(found[0]), "share": np.concatenate(found[1])})

        sent = pa.schema([("node", pa.int32()), ("share", pa.float64()), ("rows", pa.binary()), ("bins", pa.binary())])
        packs = numbered.select("__values", "__row").mapInArrow(send, "node int, share double, rows binary, bins binary")
        shares = packs.groupBy("node").cogroup(self.branches.groupBy("node")).applyInArrow(follow, "__row long, share double")
        # Shares come in any order, which may change the last digits of their sum.
        means = shares.groupBy("__row").agg(F.round(F.sum("share") / trees, 12).alias("probability"))
        return numbered.join(means, "__row").select(*keep, "probability")


PACKED = ", ".join(f"{name} binary" for name in NODE_TYPES)


def _by_node(node: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each node with the places where it stands."""
    order = np.argsort(node, kind="stable")
    starts = np.flatnonzero(np.diff(node[order], prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(order)]):
        yield int(node[order[start]]), order[start:end]


def _bag(seed: int, tree: int, shard: int, rows: int) -> np.ndarray:
    """How often each row of a shard is in a tree's bootstrap sample."""
    return TIMES_DRAWN[np.random.default_rng([seed, tree, shard]).integers(0, 1 << 16, rows, dtype=np.uint16)]


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            label = np.frombuffer(row["label"], np.uint8)
            yield row["shard"], np.frombuffer(row["bins"], np.uint8).reshape(-1, len(label)), label, np.frombuffer(row["weight"], np.float64)


def _packed_shards(rows: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """One row per partition of (values, label, weight), in the partition's order."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(_binned(_matrix(b["values"]), cuts), b["label"].to_numpy().astype(np.uint8), b["weight"].to_numpy()) for b in batches if len(b)]
        if parts:
            bins, label, weight = zip(*parts)
            packed = {"bins": np.concatenate(bins, axis=1), "label": np.concatenate(label), "weight": np.concatenate(weight)}
            yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), **{k: v.tobytes() for k, v in packed.items()}}])

    return rows.mapInArrow(pack, "shard long, bins binary, label binary, weight binary")


def _level_splits(shards: DataFrame, trees: int, nodes: Nodes, slots: np.ndarray, tried: list[np.ndarray], seed: int, max_bins: int) -> dict[str, np.ndarray]:
    """The best split of each open node; slots numbers them within their tree (-1: not open)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, bins, label, weight in _shards(batches):
            for tree in range(trees):
                if not len(tried[tree]):
                    continue
                drawn = _bag(seed, tree, shard, len(label))
                inside = np.flatnonzero(drawn)
                slot = slots[nodes.reached(bins, inside, tree)]
                at, slot = inside[slot >= 0], slot[slot >= 0]
                total = _counts(bins, at, slot, tried[tree], label, drawn[at] * weight[at], max_bins)
                pieces = range(0, len(total), NODES_AT_ONCE)
                yield pa.RecordBatch.from_pylist([{"tree": tree, "first": i, "shard": shard, "counts": total[i : i + NODES_AT_ONCE].tobytes()} for i in pieces])

    def choose(key: tuple, table: pa.Table) -> pa.Table:
        tree, first = key[0].as_py(), key[1].as_py()
        some = tried[tree][first : first + NODES_AT_ONCE]
        # Added in the order of shards, so that reruns agree to the last digit.
        total = sum(np.frombuffer(c, np.float64) for c in table.sort_by("shard")["counts"].to_pylist())
        feature, cut, gain, left, total = _best_splits(total.reshape(*some.shape, max_bins, 2), some)
        columns = {"tree": np.full(len(some), tree), "slot": first + np.arange(len(some)), "feature": feature, "cut": cut, "gain": gain}
        return pa.table({**columns, "left0": left[:, 0], "left1": left[:, 1], "all0": total[:, 0], "all1": total[:, 1]})

    counted = shards.mapInArrow(count, "tree long, first long, shard long, counts binary")
    doubles = ", ".join(f"{name} double" for name in ("gain", "left0", "left1", "all0", "all1"))
    found = counted.groupBy("tree", "first").applyInArrow(choose, f"tree long, slot long, feature long, cut long, {doubles}").toArrow()
    return {name: found.sort_by([("tree", "ascending"), ("slot", "ascending")])[name].to_numpy() for name in found.column_names}


def _branches(shards: DataFrame, trees: int, nodes: Nodes, handed_over: dict[int, int], seed: int, max_bins: int) -> DataFrame:
    """What lies under the nodes handed over, each grown in one task by the rows that reach it; they name the levels left."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, bins, label, weight in _shards(batches):
            for tree in range(trees):
                drawn = _bag(seed, tree, shard, len(label))
                inside = np.flatnonzero(drawn)
                found = []
                for node, some in _by_node(nodes.reached(bins, inside, tree)):
                    if node in handed_over:
                        at = inside[some]
                        packed = {"bins": bins[:, at], "label": label[at], "weight": drawn[at] * weight[at]}
                        found.append({"node": node, "tree": tree, "shard": shard, **{k: v.tobytes() for k, v in packed.items()}})
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema=sent)

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        node, parts = key[0].as_py(), list(zip(*_shards(table.sort_by("shard").to_batches())))
        bins, label, weight = np.concatenate(parts[1], axis=1), np.concatenate(parts[2]), np.concatenate(parts[3])
        grown, gains = _grow(bins, label, weight, [seed, node], max_bins, handed_over[node])
        row = {"node": node, "tree": table["tree"][0].as_py(), "size": len(grown.child), "gains": gains.tolist(), **grown.packed()}
        return pa.Table.from_pylist([row], schema=result)

    whole = [("node", pa.int32()), ("tree", pa.int32())]
    sent = pa.schema([*whole, ("shard", pa.int64()), *[(name, pa.binary()) for name in ("bins", "label", "weight")]])
    result = pa.schema([*whole, ("size", pa.int64()), ("gains", pa.list_(pa.float64())), *[(name, pa.binary()) for name in NODE_TYPES]])
    tasks = min(len(handed_over), max(4 * shards.sparkSession.sparkContext.defaultParallelism, len(handed_over) // 16))
    packs = shards.mapInArrow(send, "node int, tree int, shard long, bins binary, label binary, weight binary").repartition(tasks, "node")
    return materialize(packs.groupBy("node").applyInArrow(grow, f"node int, tree int, size long, gains array<double>, {PACKED}"))


def binned_shards(rows: DataFrame, max_bins: int) -> tuple[DataFrame, list[np.ndarray], int]:
    """Cached shards of the (values, label, weight) rows, where each feature is cut, and the number of rows.

    Rows are placed and ordered by their rounded values, so a seed gives the same
    model however the input was laid out.
    """
    rows = rows.persist()
    count = rows.count()
    if not count:
        raise ValueError("a model needs training rows")
    parts = max(1, min(count // SMALLEST_SHARD, max(FEW_SHARDS, count // SHARD_ROWS)))
    place = F.transform("values", lambda x: F.round(x, 6) + F.lit(0.0))
    placed = rows.withColumn("place", place).repartition(parts, F.xxhash64("place", "label")).sortWithinPartitions("place", "label").drop("place").persist()
    step = max(1, count // CUT_FROM_ROWS)

    def every_few(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-passed % step, len(batch), step), pa.int64()))
            passed += len(batch)

    some = _matrix(placed.select("values").mapInArrow(every_few, "values array<double>").toArrow()["values"].combine_chunks())
    cuts = [_choose_cuts(column, max_bins) for column in some.T]
    shards = _packed_shards(placed, cuts).persist()
    shards.count()
    placed.unpersist()
    rows.unpersist()
    return shards, cuts, count


def fit_forest(rows: DataFrame, trees: int, seed: int, max_bins: int = 32, max_depth: int | None = None) -> Forest:
    """Trees on bootstrap samples of (values, label, weight) rows with labels 0 and 1."""
    shards, cuts, count = binned_shards(rows, max_bins)
    width, depth = len(cuts), NO_LIMIT if max_depth is None else max_depth
    nodes, gains = Nodes.leaves(0, np.zeros(trees)), np.zeros((trees, width))
    handed_over = dict.fromkeys(range(trees), depth) if count <= BRANCH_ROWS else {}
    open_nodes, level = np.arange(0 if handed_over else trees), 0
    tree_of = open_nodes
    while len(open_nodes) and level < depth:
        slots = np.full(len(nodes.child), -1)
        per_tree = np.bincount(tree_of, minlength=trees)
        slots[open_nodes] = np.arange(len(open_nodes)) - (np.cumsum(per_tree) - per_tree)[tree_of]
        tried = [_candidates([seed, trees + tree, level], n, width) for tree, n in enumerate(per_tree)]
        found = _level_splits(shards, trees, nodes, slots, tried, seed, max_bins)
        left, total = np.column_stack([found["left0"], found["left1"]]), np.column_stack([found["all0"], found["all1"]])
        nodes.share[open_nodes] = _share(total)
        useful = np.flatnonzero(found["gain"])
        np.add.at(gains, (tree_of[useful], found["feature"][useful]), found["gain"][useful])
        sides = np.stack([left, total - left], axis=1)[useful].reshape(-1, 2)
        first, level = len(nodes.child), level + 1
        nodes = nodes.split(open_nodes[useful], found["feature"][useful], found["cut"][useful], _share(sides))
        mixed, small = sides.min(axis=1) > 0, (sides.sum(axis=1) <= BRANCH_ROWS) & (depth - level > FEW_LEVELS)
        handed_over.update(dict.fromkeys((first + np.flatnonzero(mixed & small)).tolist(), depth - level))
        further = np.flatnonzero(mixed & ~small)
        open_nodes, tree_of = first + further, np.repeat(tree_of[useful], 2)[further]

    branches = None
    if handed_over:
        branches = _branches(shards, trees, nodes, handed_over, seed, max_bins)
        sums = branches.groupBy("tree").agg(F.sum("size").alias("size"), F.array(*[F.sum(F.get("gains", F.lit(i))) for i in range(width)]).alias("gains")).collect()
        for row in sums:
            gains[row["tree"]] += row["gains"]
        if sum(row["size"] for row in sums) <= DRIVER_NODES:
            nodes, branches = _with_branches(nodes, branches), None
    shards.unpersist()
    shares = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    return Forest(trees, cuts, nodes, shares.sum(axis=0) / max(shares.sum(), 1e-300), branches)


def _with_branches(nodes: Nodes, branches: DataFrame) -> Nodes:
    """The nodes with all branches put in their places."""
    parts, first = [nodes], len(nodes.child)
    for row in sorted(branches.select("node", *NODE_TYPES).collect(), key=lambda r: r["node"]):
        branch = Nodes.unpacked(row)
        branch.child += first
        # The branch's first node takes the place of the one it lies under.
        at = row["node"]
        nodes.feature[at], nodes.cut[at], nodes.share[at] = branch.feature[0], branch.cut[0], branch.share[0]
        nodes.child[at] = branch.child[0] if len(branch.child) > 1 else at
        parts.append(branch)
        first += len(branch.child)
    return Nodes(*[np.concatenate([getattr(p, name) for p in parts]) for name in NODE_TYPES])
