"""Document quality: ridge regression on random Fourier features, calibrated to probabilities.

Cosines of random projections approximate a Gaussian kernel over document
statistics, so a linear fit on them follows curved boundaries. The fit needs
only sums over the rows, which each partition adds up for itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagekit.llm.storage import id_remainder, saved, ship_package
from usagekit.sources.tables import read_table

FEATURES = 256    # random cosines
WIDTH = 3.0       # of the kernel, in standard deviations of a statistic
PENALTY = 1.0     # ridge
STEPS = 2000      # score bins of the calibration
THRESHOLD = 0.3
AT_ONCE = 1000    # documents whose cosines are held together
FOLDS = 5         # documents of fold 0 are never learned from, those of fold 1 calibrate

UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
SYMBOLS, STOPS, OTHER = b"#*$%&|<>{}[]\\/=_~^@+", b".?!", b",;:'\"()-"
HIGH = bytes(range(128, 256))
STATISTICS = 17


def statistics_of(data: bytes | None) -> list[float]:
    """Numbers that describe a text's form, not its topic; a null text counts as empty."""
    data = data or b""
    words = data.split()
    size, n = max(1, len(data)), max(1, len(words))
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    counts = Counter(words)
    top = counts.most_common(1)[0][1] if counts else 0
    lines = [line for line in data.split(b"\n") if line.strip()]
    same = sum(a == b for a, b in zip(words, words[1:]))
    ended = sum(line.rstrip()[-1:] in b".?!" for line in lines)
    return [np.log1p(len(words)), np.log1p(len(data)), (len(data) - len(words)) / n, len(counts) / n, top / n, same / n,
            share(UPPER), share(DIGITS), share(SYMBOLS), share(STOPS), share(OTHER), share(HIGH),
            len(set(lines)) / max(1, len(lines)), ended / max(1, len(lines)), len(lines) / n,
            sum(len(w) <= 3 for w in words) / n, data.count(b"!!") / n]


def document_statistics(text: Column) -> Column:
    """The statistics of each text, as an array."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics_of(t) for t in texts])

    return of(text.cast("binary"))


@dataclass
class QualityModel:
    """A fitted scorer; its size does not depend on the data."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    at: np.ndarray      # raw scores of the calibration steps, ascending
    value: np.ndarray   # calibrated probability at each of them

    def raw(self, rows: np.ndarray) -> np.ndarray:
        parts = (rows[at:at + AT_ONCE] for at in range(0, max(1, len(rows)), AT_ONCE))
        return np.concatenate([cosines(part, self.mean, self.scale) @ self.weights for part in parts])

    def predict(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(rows), self.at, self.value)

    def score(self, statistics: Column) -> Column:
        """Probability that a document with these statistics has label 1."""

        @F.pandas_udf("double")
        def of(rows: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.stack(rows)) if len(rows) else [], dtype="float64")

        return of(statistics)


def cosines(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Random features of statistics, the same in every process, with a constant at the end."""
    random = np.random.default_rng(7)
    directions = random.normal(0, 1 / WIDTH, (STATISTICS, FEATURES))
    shift = random.uniform(0, 2 * np.pi, FEATURES)
    scaled = np.clip((rows - mean) / scale, -6, 6)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(scaled @ directions + shift), np.ones((len(rows), 1))])


def isotonic(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The non-decreasing means closest to ``ones / rows``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for one, n in zip(ones, rows):
        pools.append([one, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([[one / n] * int(k) for one, n, k in pools])


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from the rows of ``statistics`` (doc_id, statistics) that ``labels`` (doc_id, quality) marks 0 or 1.

    Documents of fold 0 are left out; rows without an id or label teach
    nothing. Without any labelled row there is no model.
    """
    ship_package(statistics.sparkSession)
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("y"))
    rows = saved(statistics.join(marked, "doc_id").withColumn("fold", id_remainder(F.col("doc_id"), FOLDS)).where("fold > 0")
                 .select("fold", "y", "statistics"), "labelled")
    moments = rows.agg(F.count("*").alias("n"), *(f(F.col("statistics")[k]).alias(f"{name}{k}")
                       for k in range(STATISTICS) for name, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    if not moments["n"]:
        return None
    mean = np.array([moments[f"m{k}"] for k in range(STATISTICS)])
    scale = np.array([max(moments[f"s{k}"], 1e-6) for k in range(STATISTICS)])
    size = FEATURES + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for part in (batch.slice(at, AT_ONCE) for batch in batches for at in range(0, batch.num_rows, AT_ONCE)):
            x = np.array(part.column("statistics").to_pylist()).reshape(-1, STATISTICS)
            z = cosines(x, mean, scale)
            total += z.T @ np.hstack([z, part.column("y").to_numpy()[:, None]])
        yield pa.RecordBatch.from_pydict({"k": np.arange(total.size), "v": total.ravel()})

    fitted = rows.where("fold != 1")
    cells = fitted.mapInArrow(partial, "k bigint, v double").groupBy("k").agg(F.sum("v").alias("v")).toPandas()
    sums = np.zeros(size * (size + 1))
    sums[cells["k"]] = cells["v"]
    sums = sums.reshape(size, size + 1)
    weights = np.linalg.solve(sums[:, :size] + PENALTY * np.eye(size), sums[:, size])
    # Until it is calibrated the model returns the raw score, within these ends.
    ends = np.array([-0.5, 1.5])
    model = QualityModel(mean, scale, weights, ends, ends)
    step = F.round(model.score(F.col("statistics")) * STEPS)
    # The steps bound what reaches this process.
    bins = (rows.where("fold = 1").groupBy(step.alias("step")).agg(F.sum("y").alias("ones"), F.count("*").alias("n"))
            .orderBy("step").toPandas())
    if len(bins):
        model.at = bins["step"].to_numpy() / STEPS
        model.value = isotonic(bins["ones"].to_numpy(float), bins["n"].to_numpy(float))
    else:
        model.at = model.value = np.array([0.0, 1.0])
    return model


def score_documents(docs: DataFrame, labels: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` (doc_id, text, ...) with its quality ``score``.

    An earlier column named score is replaced. Without any label every score is 0.5.
    """
    ship_package(docs.sparkSession)
    statistics = document_statistics(F.col("text"))
    model = fit_quality(saved(docs.select("doc_id", statistics.alias("statistics")), "statistics"), labels)
    # Taken again from the text: that costs less than to write all texts, or to join them to their statistics.
    score = model.score(statistics) if model else F.lit(0.5)
    return docs.select(*(c for c in keep if c != "score"), score.alias("score"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and the verdict at the standard threshold."""
    scored = score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ["doc_id"])
    return scored.select("doc_id", (id_remainder(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
