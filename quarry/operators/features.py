"""Feature engineering: scaling learned on training rows, indicators, binning, imputation.

A scaler learns all of its statistics in one aggregate over the training rows
and applies them as column arithmetic, so test rows never influence it and
applying it is a narrow map with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.common import broadcast_checked


@dataclass
class MinMaxScaler:
    low: dict[str, float]
    high: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "MinMaxScaler":
        aggs = []
        for c in columns:
            aggs += [F.min(F.col(c).cast("double")).alias(f"lo_{c}"),
                     F.max(F.col(c).cast("double")).alias(f"hi_{c}")]
        row = train.agg(*aggs).first()
        return cls({c: row[f"lo_{c}"] for c in columns}, {c: row[f"hi_{c}"] for c in columns})

    def scale(self, c: str, clip: bool = True) -> Column:
        lo, hi = self.low[c], self.high[c]
        if hi == lo:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        v = (F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo)
        # greatest and least skip nulls, which must stay missing.
        return F.when(v.isNotNull(), F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0))) if clip else v

    def unscale(self, c: str, value: Column) -> Column:
        lo, hi = self.low[c], self.high[c]
        return value * F.lit(hi - lo) + F.lit(lo)

    def transform(self, df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                  clip: bool = True) -> DataFrame:
        return df.select(*keep, *[self.scale(c, clip).alias(c) for c in columns])


@dataclass
class ZScaler:
    mean: dict[str, float]
    sd: dict[str, float]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "ZScaler":
        aggs = []
        for c in columns:
            aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                     F.stddev_samp(F.col(c).cast("double")).alias(f"s_{c}")]
        row = train.agg(*aggs).first()
        return cls({c: row[f"m_{c}"] for c in columns}, {c: row[f"s_{c}"] for c in columns})

    def scale(self, c: str) -> Column:
        sd = self.sd[c]
        if not sd:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return (F.col(c).cast("double") - F.lit(self.mean[c])) / F.lit(sd)

    def transform(self, df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
        return df.select(*keep, *[self.scale(c).alias(c) for c in columns])


def sorted_levels(df: DataFrame, col: str, max_levels: int = 10_000) -> list:
    """Distinct non-null values in ascending order; a category list is small by nature."""
    levels = [r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct()
              .limit(max_levels + 1).collect()]
    if len(levels) > max_levels:
        raise ValueError(f"{col} has more than {max_levels} levels")
    return sorted(levels)


def dummy_columns(col: str, levels: Sequence, drop_first: bool = True, sep: str = "_") -> dict[str, Column]:
    """One 0/1 column per level, named ``col<sep>level``; the first level is the baseline."""
    kept = levels[1:] if drop_first else levels
    return {f"{col}{sep}{lv}": F.when(F.col(col) == F.lit(lv), 1).otherwise(0) for lv in kept}


def interaction(a: str, b: str) -> tuple[str, Column]:
    return f"{a}_x_{b}", F.col(a) * F.col(b)


def group_fill(df: DataFrame, value: str, group: str, stat: str = "mean") -> DataFrame:
    """Replace nulls of ``value`` with the ``stat`` of its group (mean, or exact median)."""
    if stat == "mean":
        fills = df.groupBy(group).agg(F.avg(value).alias("_fill"))
    else:
        from quarry.operators.profile import quantiles
        fills = quantiles(df.select(group, value), [group], value, {"_fill": 0.5})
    return (df.join(broadcast_checked(fills), group, "left")
            .withColumn(value, F.coalesce(F.col(value), F.col("_fill"))).drop("_fill"))
