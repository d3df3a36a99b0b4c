"""Numeric column expressions."""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# libm_exp runs on the executors; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Guard added to denominators in ratio features (a / (b + EPS)).
EPS = 1e-6


def round_half_even(c: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, as NumPy does.

    ``rint(x * 10^d) / 10^d`` reproduces NumPy's ``round``; Spark's own
    ``round`` (half up) and ``bround`` (exact decimal) differ from it on
    values that are not exact in binary.
    """
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def scaled_long(c: Column, places: int) -> Column:
    """A value already rounded to ``places`` as an exact integer count of units.

    Summing these keeps means of rounded values independent of summation order.
    """
    return F.rint(c * F.lit(float(10 ** places))).cast("long")


def eps_div(a: Column, b: Column) -> Column:
    return a / (b + F.lit(EPS))


def clip(c: Column, lo: Column | float, hi: Column | float) -> Column:
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    return F.least(F.greatest(c, lo), hi)


@pandas_udf(DoubleType())
def libm_exp(x: pd.Series) -> pd.Series:
    """exp() of the C math library, which the planned arrival curves are
    defined with.  The JVM's exp may differ from it in the last bit, and a
    rate's last bit can move a whole arrival by a minute.  Used only on the
    few curve terms of each scenario-hour, so the Python step stays small."""
    return pd.Series([math.exp(v) if v == v else v for v in x], index=x.index, dtype="float64")


def gaussian(h: Column, peak: Column, width: Column, height: Column) -> Column:
    """max(0, height * exp(-0.5 * ((h - peak) / max(width, 0.01))^2))."""
    z = (h - peak) / F.greatest(width, F.lit(0.01))
    return F.greatest(F.lit(0.0), height * libm_exp(F.lit(-0.5) * z * z))
