"""Hard negatives for anchor vectors: close vectors of another label.

Vectors become integers, and scores are exact inner products. Anchors and
candidates are packed into tiles, and each pair of tiles is multiplied by
Strassen's recursion. What a tile pair finds goes into small sorted lists that
merge in any order: first each anchor's best vectors of its own label, then,
within a window below each of those, the best of other labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagekit.llm.storage import saved, ship_package

POSITIVES = 5
NEGATIVES = 3
TILE = 2048       # vectors
LEAF = 32         # side up to which blocks are multiplied directly
GROUP = 8         # tiles of each side, about, that one task multiplies at a time
NONE = np.iinfo(np.int64).min
EXACT = 1 << 53   # integers below this are exact as doubles


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Direct product, in doubles where these are exact."""
    largest = [max(abs(int(x.min())), abs(int(x.max()))) if x.size else 0 for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Product of two int64 matrices with seven half-size products instead of eight.

    Odd sides are padded with zeros. Sums wrap at 64 bits, so every entry that
    fits into 64 bits is exact whatever the intermediate values.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= leaf:
        return _product(a, b)
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = (m + 1) // 2, (k + 1) // 2, (n + 1) // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest allowed scores of each row and their ids; the first column wins a tie."""
    left = np.where(allowed, scores, NONE)
    rows = np.arange(len(left))
    found, who = np.full((len(left), count), NONE), np.zeros((len(left), count), np.int64)
    for k in range(min(count, left.shape[1])):
        at = left.argmax(axis=1)
        found[:, k], who[:, k] = left[rows, at], ids[at]
        left[rows, at] = NONE
    return found, who


def merged(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The best of two such lists, smaller ids first among equal scores."""
    scores, ids = (np.concatenate(pair, axis=-1) for pair in zip(one, other))
    order = np.lexsort((ids, ~scores), axis=-1)[..., :one[0].shape[-1]]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def integer_vectors(rows: DataFrame, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Rows as (vec_id, label, vector), each component x as floor(256 * x).

    Rows with a null id, label, vector or component, or with a component that
    is not finite, are left out.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(~bad)
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * 256))
    return whole.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), scaled.alias("vector"))


TILES = "ids array<long>, labels array<long>, width long, vectors array<long>, scores array<long>"


def tiles(rows: DataFrame, size: int = TILE) -> DataFrame:
    """Pack rows of (vec_id, label, vector, scores) into numbered tiles sorted by vec_id.

    Shorter vectors are padded with zeros, shorter lists of scores with ``NONE``.
    """

    def packed(lists: list[list[int]], width: int, filler: int) -> pa.Array:
        return pa.array([[x for row in lists for x in row + [filler] * (width - len(row))]], pa.list_(pa.int64()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = pa.Table.from_batches([batch.slice(at, size)]).sort_by("vec_id").to_pydict()
                width = max(map(len, part["vector"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["vec_id"]], pa.list_(pa.int64())), pa.array([part["label"]], pa.list_(pa.int64())), pa.array([width], pa.int64()),
                     packed(part["vector"], width, 0), packed(part["scores"], POSITIVES, NONE)], ["ids", "labels", "width", "vectors", "scores"])

    return saved(rows.mapInArrow(pack, TILES).withColumn("tile", F.monotonically_increasing_id()), "tiles")


def _read(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels, vectors and known scores of each tile."""
    for row in range(table.num_rows):
        ids, labels, vectors, scores = (table.column(c)[row].values.to_numpy() for c in ("ids", "labels", "vectors", "scores"))
        yield ids, labels, vectors.reshape(len(ids), -1), scores.reshape(len(ids), -1)


def _window(positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score from 50 to 95 percent of a positive's, in whole numbers that cannot overflow."""
    return -(-positive // 2), positive // 20 * 19 + positive % 20 * 19 // 20


def _positives(scores: np.ndarray, same: np.ndarray, ids: np.ndarray, others: np.ndarray, known: np.ndarray) -> list[tuple]:
    return [best(scores, same & (ids[:, None] != others), others, POSITIVES)]


def _negatives(scores: np.ndarray, same: np.ndarray, ids: np.ndarray, others: np.ndarray, known: np.ndarray) -> list[tuple]:
    found = []
    for positive in known.T:
        low, high = _window(positive)
        allowed = ~same & (scores >= low[:, None]) & (scores <= high[:, None]) & (positive != NONE)[:, None]
        found.append(best(scores, allowed, others, NEGATIVES))
    return found


def _lists(anchors: DataFrame, candidates: DataFrame, find) -> DataFrame:
    """Rows (anchor_id, slot, score, other_id) of what ``find`` keeps from every pair of tiles.

    Tiles are dealt into groups, and each group of anchors meets each group of
    candidates in one task.
    """
    rows, columns = (max(1, -(-side.count() // GROUP)) for side in (anchors, candidates))
    place = F.pmod(F.xxhash64("tile"), F.lit(rows)), F.pmod(F.xxhash64("tile"), F.lit(columns))
    left = anchors.withColumn("row", place[0]).withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1)).cast("array<long>")))
    right = candidates.withColumn("column", place[1]).withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1)).cast("array<long>")))

    def multiply(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for ids, labels, vectors, known in _read(left):
            lists = None
            for others, their_labels, theirs, _ in _read(right):
                width = max(vectors.shape[1], theirs.shape[1])
                mine, yours = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, theirs))
                found = find(strassen(mine, yours.T), labels[:, None] == their_labels, ids, others, known)
                lists = found if lists is None else [merged(a, b) for a, b in zip(lists, found)]
            for slot, (scores, who) in enumerate(lists or []):
                row, column = np.nonzero(scores != NONE)
                out.append(pa.table({"anchor_id": ids[row], "slot": np.full(len(row), slot), "score": scores[row, column], "other_id": who[row, column]}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "slot", "score", "other_id")})

    return left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(
        multiply, "anchor_id long, slot long, score long, other_id long")


def _ranked(lists: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """The hard negatives of ``anchors`` among ``vectors``, both as from :func:`integer_vectors`.

    For each anchor and each of its ``POSITIVES`` best vectors of the same
    label: up to ``NEGATIVES`` vectors of other labels that score highest
    within 50 to 95 percent of the positive's score, ties to the smaller id.
    Anchors without a positive, or positives without such a vector, give no
    rows. A vector is never its own positive, nor is one with the same id.
    """
    ship_package(vectors.sparkSession)
    none = F.array().cast("array<long>")
    candidates = tiles(vectors.withColumn("scores", none))
    positives = saved(_ranked(_lists(tiles(anchors.withColumn("scores", none)), candidates, _positives), POSITIVES), "positives")
    known = positives.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("known"))
    joined = anchors.join(known.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    ready = tiles(joined.select("vec_id", "label", "vector", F.col("known.score").alias("scores")))
    found = _ranked(_lists(ready, candidates, _negatives), NEGATIVES)
    positive = positives.select("anchor_id", (F.col("rank") - 1).cast("long").alias("slot"), F.col("other_id").alias("positive_id"),
                                F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
