"""Model building blocks on pyspark.ml: features, splits, balancing, votes and metrics."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def feature(i: int, column: str = "features") -> Column:
    return F.col(column)[i]


def with_vector(df: DataFrame, column: str = "features", out: str = "vec",
                categorical: dict[int, int] | None = None, size: int | None = None) -> DataFrame:
    """Array features as an ML vector, optionally marking features as categorical.

    ``categorical`` maps a feature index to its number of values (0-based
    codes); tree learners read this from the column's ML attribute metadata.
    """
    vec = array_to_vector(F.col(column))
    if not categorical:
        return df.withColumn(out, vec)
    n = size or (max(categorical) + 1)
    nominal = [{"idx": i, "name": f"f{i}", "vals": [str(v) for v in range(k)]} for i, k in sorted(categorical.items())]
    numeric = [{"idx": i, "name": f"f{i}"} for i in range(n) if i not in categorical]
    meta = {"ml_attr": {"attrs": {"nominal": nominal, "numeric": numeric}, "num_attrs": n}}
    return df.withColumn(out, vec.alias(out, metadata=meta))


def holdout_split(df: DataFrame, key: str = "point_id", test_below: int = 3, modulus: int = 10) -> DataFrame:
    """Deterministic split by key: 'test' when key % modulus < test_below, else 'train'."""
    return df.withColumn("subset", F.when((F.col(key) % modulus) < test_below, "test").otherwise("train"))


def seeded_split(df: DataFrame, key: str, seed: int, test_share: float = 0.3) -> DataFrame:
    """Hash split on a key with a seed: independent of partitioning and run."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10000))
    return df.withColumn("subset", F.when(bucket < int(test_share * 10000), "test").otherwise("train"))


def interaction(df: DataFrame, a: Column, b: Column, out: str = "x") -> DataFrame:
    return df.withColumn(out, F.array(a.cast("double"), b.cast("double"), (a * b).cast("double")))


def balance_classes(df: DataFrame, label: str = "label", factor: int = 5) -> DataFrame:
    """Repeat majority rows ``factor`` times and minority rows floor(factor * M / m) times.

    Class counts are one row per label value (two rows for a binary label),
    so joining them back is a bounded broadcast.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy()
    counts = counts.select(label, "_n", F.max("_n").over(w).alias("_big"), F.min("_n").over(w).alias("_small"))
    counts = counts.withColumn("_top", F.when(F.col("_n") == F.col("_big"), F.col(label)))
    counts = counts.withColumn("_maj", F.max("_top").over(w))
    reps = counts.select(label, F.when(F.col(label) == F.col("_maj"), F.lit(factor))
                         .otherwise(F.floor(F.lit(factor) * F.col("_big") / F.col("_small"))).cast("int").alias("_k"))
    joined = df.join(F.broadcast(reps), label)
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_k")))).drop("_k")


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def vote(score: Column, threshold: float) -> Column:
    """+1 above t, -1 below 1 - t, else 0 (bounds excluded)."""
    return F.when(score > threshold, 1).when(score < 1 - threshold, -1).otherwise(0).cast("int")


def agreement(v1: Column, v2: Column) -> Column:
    return F.when(v1 == v2, v1).otherwise(0).cast("int")


def classification_summary(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, accuracy, error and micro-averaged precision, recall and F-measure (all equal accuracy)."""
    out = df.agg(F.count(F.lit(1)).alias("n"),
                 F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("accuracy"))
    return out.select("n", "accuracy", (1 - F.col("accuracy")).alias("error"),
                      F.col("accuracy").alias("precision"), F.col("accuracy").alias("recall"),
                      F.col("accuracy").alias("f_measure"))


def class_precision_recall(df: DataFrame, truth: str, vote_col: str, classes=(1, -1)) -> DataFrame:
    """Per class: precision over rows voting that class, recall over rows truly of it."""
    aggs = []
    for c in classes:
        aggs += [F.count_if(F.col(vote_col) == c).alias(f"p{c}"),
                 F.count_if((F.col(vote_col) == c) & (F.col(truth) == c)).alias(f"c{c}"),
                 F.count_if(F.col(truth) == c).alias(f"a{c}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).cast("int").alias("class"), F.col(f"p{c}").alias("predicted"),
                     F.col(f"c{c}").alias("correct"), F.col(f"a{c}").alias("actual")) for c in classes]
    out = wide.select(F.inline(F.array(*rows)))
    return out.select("*", F.try_divide(F.col("correct").cast("double"), F.col("predicted")).alias("precision"),
                      F.try_divide(F.col("correct").cast("double"), F.col("actual")).alias("recall"))


