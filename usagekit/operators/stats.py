"""Statistics as aggregations: summaries, correlations, chi-square and
Kolmogorov-Smirnov tests, kernel density and Welch's t.

Every statistic is one or two aggregation passes over the table; only the
one-row results meet the small tail-probability helpers.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagekit.functions.distributions import chi2_p_value, kolmogorov_p_value, normal_cdf, t_p_value
from usagekit.operators.relational import running_total


def column_summary(df: DataFrame, columns: dict[int | str, Column]) -> DataFrame:
    """Mean, sample variance and non-zero count of each named column, one row per column."""
    aggs = []
    for i, (name, c) in enumerate(columns.items()):
        aggs += [F.avg(c).alias(f"m{i}"), F.var_samp(c).alias(f"v{i}"),
                 F.count_if(c != 0).alias(f"z{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("feature"), F.col(f"m{i}").alias("mean"),
                     F.col(f"v{i}").alias("variance"), F.col(f"z{i}").alias("nonzeros"))
            for i, name in enumerate(columns)]
    return wide.select(F.inline(F.array(*rows)))


def correlation(df: DataFrame, x: Column, y: Column) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("pearson"))


def correlation_matrix(df: DataFrame, columns: dict[int | str, Column]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns.

    The covariance is accumulated by a distributed tree aggregation
    (``pyspark.ml.stat.Correlation``); only the k x k matrix, bounded by the
    number of columns, reaches the driver.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation

    names = list(columns)
    vecs = df.select(array_to_vector(F.array(*[c.cast("double") for c in columns.values()])).alias("_v"))
    matrix = Correlation.corr(vecs, "_v").first()[0].toArray()
    rows = [(a, b, float(matrix[i][j])) for i, a in enumerate(names) for j, b in enumerate(names)]
    key = "INT" if all(isinstance(n, int) for n in names) else "STRING"
    return df.sparkSession.createDataFrame(rows, f"i {key}, j {key}, pearson DOUBLE")


def chi_square_fit(df: DataFrame, category: str | Column, weight: str | Column | None = None) -> DataFrame:
    """Goodness of fit of category frequencies to a uniform spread over the observed categories.

    sum((O - E)^2 / E) with E = n / k equals k * sum(O^2) / n - n.
    """
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    counts = df.groupBy(category).agg(F.sum(w).cast("double").alias("_o"))
    one = counts.agg(F.count(F.lit(1)).alias("_k"), F.sum("_o").alias("_n"), F.sum(F.col("_o") ** 2).alias("_s2"))
    stat = F.col("_k") * F.col("_s2") / F.col("_n") - F.col("_n")
    out = one.select(stat.alias("statistic"), (F.col("_k") - 1).cast("int").alias("df"))
    return out.select("statistic", "df", chi2_p_value(F.col("statistic"), F.col("df")).alias("p_value"))


def chi_square_independence(df: DataFrame, a: str, b: str, group: list[str] | None = None) -> DataFrame:
    """Pearson independence test of two categorical columns, empty cells counted.

    sum over all cells of (O - E)^2 / E = n * sum over non-empty cells of
    O^2 / (row_total * col_total) - n, so empty cells never need materialising.
    ``group`` runs one test per group (e.g. per feature of a long table).
    """
    g = group or []
    cells = df.groupBy(*g, a, b).agg(F.count(F.lit(1)).cast("double").alias("_o"))
    rows = cells.groupBy(*g, a).agg(F.sum("_o").alias("_rt"))
    cols = cells.groupBy(*g, b).agg(F.sum("_o").alias("_ct"))
    joined = cells.join(rows, [*g, a]).join(cols, [*g, b])
    parts = joined.groupBy(*g).agg(
        F.sum(F.col("_o") * F.col("_o") / (F.col("_rt") * F.col("_ct"))).alias("_q"),
        F.sum("_o").alias("_n"),
        F.count_distinct(a).alias("_ka"), F.count_distinct(b).alias("_kb"))
    stat = F.col("_n") * F.col("_q") - F.col("_n")
    out = parts.select(*g, stat.alias("statistic"),
                       ((F.col("_ka") - 1) * (F.col("_kb") - 1)).cast("int").alias("df"))
    return out.select(*g, "statistic", "df", chi2_p_value(F.col("statistic"), F.col("df")).alias("p_value"))


def ks_statistic(df: DataFrame, value: Column, cdf: Callable[[Column], Column]) -> DataFrame:
    """One-sample KS statistic D against a CDF given as a column function, plus n.

    Values are first counted per distinct value (a partial aggregation, so a
    value shared by a third of the rows is one row), then cumulative counts
    run over the sorted distinct values without a single-task window. At a
    value with count c and cumulative count C the gap is checked just before
    it, F - (C - c)/n, and at it, C/n - F.
    """
    vals = df.select(value.cast("double").alias("x")).where("x IS NOT NULL AND NOT isnan(x)")
    counts = vals.groupBy("x").agg(F.count(F.lit(1)).alias("c"))
    cum = running_total(counts, ["x"], "c", "cum", total="n")
    f = cdf(F.col("x"))
    gap = F.greatest(f - (F.col("cum") - F.col("c")) / F.col("n"), F.col("cum") / F.col("n") - f)
    return cum.agg(F.max("n").cast("bigint").alias("n"), F.max(gap).alias("statistic"))


def ks_normal(df: DataFrame, value: Column, mean: float = 0.0, std: float = 1.0) -> DataFrame:
    """Two-sided one-sample KS test against N(mean, std^2), asymptotic p-value."""
    d = ks_statistic(df, value, lambda x: normal_cdf(x, mean, std))
    return d.select(F.col("n").cast("bigint").alias("n"), "statistic",
                    kolmogorov_p_value(F.sqrt(F.col("n")) * F.col("statistic")).alias("p_value"))


def kernel_density(df: DataFrame, value: Column, points: list[float], bandwidth: float) -> DataFrame:
    """Gaussian kernel density at each point, all points in one aggregation pass."""
    norm = 1.0 / (bandwidth * math.sqrt(2.0 * math.pi))
    aggs = [F.avg(F.exp(-F.pow((F.lit(float(p)) - value) / bandwidth, 2) / 2.0) * norm).alias(f"d{i}")
            for i, p in enumerate(points)]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(float(p)).alias("point"), F.col(f"d{i}").alias("density"))
            for i, p in enumerate(points)]
    return wide.select(F.inline(F.array(*rows)))


def welch_t(stats: DataFrame) -> DataFrame:
    """Welch's t, Welch-Satterthwaite degrees of freedom and the two-sided p-value.

    ``stats`` has n_treat, n_ctrl, mean_treat, mean_ctrl, var_treat, var_ctrl;
    rows with fewer than two samples in a group get null results.
    """
    a = F.col("var_treat") / F.col("n_treat")
    b = F.col("var_ctrl") / F.col("n_ctrl")
    ok = (F.col("n_treat") >= 2) & (F.col("n_ctrl") >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("mean_treat") - F.col("mean_ctrl")) / F.sqrt(a + b))
    dof = F.when(ok, (a + b) ** 2 / (a ** 2 / (F.col("n_treat") - 1) + b ** 2 / (F.col("n_ctrl") - 1)))
    out = stats.withColumn("t", t).withColumn("df", dof)
    return out.withColumn("p_value", t_p_value(F.col("t"), F.col("df")))
