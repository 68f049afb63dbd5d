"""Distribution functions for test statistics, as pandas UDFs.

Spark aggregates the statistics; only their one-row results pass through the
tail probabilities. The normal distribution function runs on whole columns.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship these helpers to Python workers by value, so tasks need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The normal distribution function at every 1/512 from -9 to 9; between them, a Taylor step.
_PER_UNIT, _REACH = 512, 9
_NORMAL = np.array([math.erfc(-i / _PER_UNIT / math.sqrt(2)) / 2
                    for i in range(-_REACH * _PER_UNIT, _REACH * _PER_UNIT + 1)])


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution with a whole number of degrees of freedom.

    Each two degrees more add one term to the tail, from exp(-x/2) for two
    degrees and the normal tail for one.
    """
    if df < 1:
        return math.nan
    if x <= 0:
        return 1.0
    half = x / 2
    if df % 2:
        tail, orders = math.erfc(math.sqrt(half)), np.arange(1, df // 2 + 1) - 0.5
    else:
        tail, orders = math.exp(-half), np.arange(1, df // 2)
    terms = orders * math.log(half) - half - np.array([math.lgamma(k + 1) for k in orders])
    return min(1.0, tail + float(np.exp(terms).sum()))


def t_two_sided(t: float, df: float) -> float:
    """Two-sided tail probability of Student's t for one or more degrees of freedom.

    With t = sqrt(df) * tan(angle) the density is a power of the cosine, so the
    tail is the share of that integral beyond the angle of ``t``.
    """
    if df < 1:
        return math.nan

    def beyond(start: float) -> float:
        # Points crowd towards both ends, where the integrand may be steep.
        u = np.linspace(-4.0, 4.0, 2001)
        width = math.pi / 2 - start
        left = width / (1 + np.exp(-math.pi * np.sinh(u)))
        right = width / (1 + np.exp(math.pi * np.sinh(u)))
        step = left * right / width * math.pi * np.cosh(u)
        return float(np.sum(np.exp((df - 1) * np.log(np.sin(right))) * step))

    return min(1.0, beyond(math.atan(abs(t) / math.sqrt(df))) / beyond(0.0))


def kolmogorov_sf(x: float) -> float:
    """Asymptotic Kolmogorov tail P(K > x) = 2 * sum (-1)^(k-1) exp(-2 k^2 x^2)."""
    if x < 0.2:
        return 1.0   # to double precision
    k = np.arange(1, 31)
    return float(np.clip(2 * np.sum(np.where(k % 2, 1, -1) * np.exp(-2.0 * (k * x) ** 2)), 0.0, 1.0))


def standard_normal_cdf(z: np.ndarray) -> np.ndarray:
    """Distribution function of N(0, 1), vectorised."""
    z = np.clip(z, -_REACH, _REACH)
    index = np.rint(np.nan_to_num(z) * _PER_UNIT).astype(int)
    at = index / _PER_UNIT
    d = z - at
    density = np.exp(-at * at / 2) / math.sqrt(2 * math.pi)
    return _NORMAL[index + _REACH * _PER_UNIT] + density * d * (1 - at * d / 2 + (at * at - 1) * d * d / 6)


@pandas_udf(DoubleType())
def _chi2_sf(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else chi2_sf(a, int(b)) for a, b in zip(x, df)], dtype=float)


@pandas_udf(DoubleType())
def _t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else t_two_sided(a, b) for a, b in zip(t, df)], dtype=float)


@pandas_udf(DoubleType())
def _kolmogorov_sf(x: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) else kolmogorov_sf(a) for a in x], dtype=float)


@pandas_udf(DoubleType())
def _standard_normal_cdf(z: pd.Series) -> pd.Series:
    return pd.Series(standard_normal_cdf(z.to_numpy(dtype=float)))


def chi2_p_value(statistic: Column, df: Column) -> Column:
    return _chi2_sf(statistic.cast("double"), df.cast("double"))


def t_p_value(t: Column, df: Column) -> Column:
    return _t_two_sided(t.cast("double"), df.cast("double"))


def kolmogorov_p_value(x: Column) -> Column:
    return _kolmogorov_sf(x.cast("double"))


def normal_cdf(x: Column, mean: float = 0.0, std: float = 1.0) -> Column:
    """Distribution function of N(mean, std^2) at ``x``."""
    return _standard_normal_cdf((x.cast("double") - F.lit(float(mean))) / F.lit(float(std)))
