"""Hard negatives against scores of all pairs, and the matrix product against plain multiplication."""

import math

import numpy as np

from usagekit.llm import negatives
from usagekit.llm.negatives import hard_negatives, integer_vectors, strassen


def direct(rows, is_anchor):
    """Hard negatives of (vec_id, label, vector) rows."""
    good = [(i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
            if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector)]
    out = []
    for anchor, label, vector in good:
        if not is_anchor(anchor):
            continue
        scored = [(-sum(a * b for a, b in zip(vector, other)), i, theirs) for i, theirs, other in good]
        same = sorted((s, i) for s, i, theirs in scored if theirs == label and i != anchor)[:5]
        for score, positive in same:
            fits = sorted((s, i) for s, i, theirs in scored if theirs != label and 50 * -score <= 100 * -s <= 95 * -score)[:3]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    vectors = integer_vectors(frame)
    found = hard_negatives(vectors, vectors.where("vec_id % 5 = 0"))
    return sorted(map(tuple, found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()))


def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "GROUP", 1)
    numbers = np.random.default_rng(3)
    rows = [(int(i), int(i) % 3, (numbers.normal(size=40) + 1).tolist()) for i in range(60)]
    rows += [(i, i % 2, [0.5] * 40) for i in range(60, 80)]                        # ties
    rows += [(80, 1, [1.0, 2.0]), (81, 1, []), (85, 2, [3.0] * 45), (90, 77, [1.0] * 40)]  # other lengths, a lone label
    rows += [(95, None, [1.0] * 40), (100, 1, None), (105, 1, [1.0, None]), (110, 1, [float("nan")]), (115, 0, [float("inf")]), (None, 1, [1.0])]
    assert mined(spark, rows) == direct(rows, lambda i: i % 5 == 0)


def test_no_rows_without_vectors(spark):
    assert mined(spark, []) == []


def test_strassen_is_exact_for_odd_shapes_and_large_numbers():
    numbers = np.random.default_rng(5)
    for shape in ((1, 1, 1), (7, 5, 3), (33, 64, 70), (40, 37, 35)):
        for largest in (1000, 2**29):
            a, b = numbers.integers(-largest, largest, shape[:2]), numbers.integers(-largest, largest, shape[1:])
            assert (strassen(a, b, leaf=4) == a @ b).all()
