"""Helpers shared by the report functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Reports round doubles to this many decimal places, so that results computed by different
# engines (or in a different summation order) compare equal.
REPORT_DECIMALS = 6


def round_double(c: Column, decimals: int = REPORT_DECIMALS) -> Column:
    """Round half away from zero to ``decimals`` places, going through a 12-place decimal first
    so that summation noise of a few ulps around a tie does not decide the direction. NaN and
    infinities pass through unchanged."""
    r = F.round(c.try_cast("decimal(38,12)"), decimals).cast("double")
    return F.when(r.isNull() & c.isNotNull(), c).otherwise(r)


def round_doubles(df: DataFrame, decimals: int = REPORT_DECIMALS) -> DataFrame:
    """Round every double column of ``df`` to ``decimals`` places; other columns pass through."""
    return df.select([
        round_double(F.col(f"`{f.name}`"), decimals).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields])
