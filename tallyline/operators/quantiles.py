"""Exact and approximate quantiles per group.

Exact quantiles use linear interpolation between order statistics: for
probability q over n sorted values, position q*(n-1) (zero-based) lies between
the values at floor and ceil of it.

Rather than gathering a group's raw values (Spark's ``percentile`` keeps a hash
map of them in memory), the values are first reduced to ``(group, value,
count)`` by a partial aggregate and counted by bins of close values. Only the
bins that hold a wanted order statistic are ranked (see ``quantiles_of_counts``), so
even of a group holding a large share of all rows few values are sorted. The order
statistics are then picked out by a grouped conditional aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values are binned by their size: each bin's upper end is about 3% above its lower one.
BINS_PER_E = 32
# Above the logarithm of every finite double.
LARGEST_LOG = 1000.0


def value_bin(value: Column) -> Column:
    """A number that never falls while the value rises, equal for values close to each other.

    It is never NULL: a join on it would else look for NULLs before the values are counted.
    """
    size = F.floor(F.least(F.log1p(F.abs(value)), F.lit(LARGEST_LOG)) * F.lit(BINS_PER_E))
    return F.coalesce(F.when(value < 0, -size - 1).otherwise(size), F.lit(0))


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """How often (``_c``) each group has each value; NULL counts as 0 times."""
    return df.groupBy(*group_cols, value_col).agg(F.count(value_col).alias("_c"))


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: dict[str, float]
) -> DataFrame:
    """One row per group with a non-NULL value: group columns, ``n`` and one column per prob.

    ``probs`` maps output column names to probabilities in [0, 1].
    """
    return quantiles_of_counts(value_counts(df, group_cols, value_col), group_cols, value_col, probs)


def quantiles_of_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
) -> DataFrame:
    """``exact_quantiles`` from ``value_counts``, which are read twice.

    Counts per bin of close values tell which bins hold the order statistics that
    the quantiles lie between, and how many values come before them. Only the values
    in those bins are ranked. The result is exact; the bins only spare the ranking of
    all other values.
    """
    group_cols = list(group_cols)

    def places() -> dict[str, Column]:
        """Zero-based places of the order statistics around each quantile."""
        at = {name: F.lit(q) * (F.col("n") - F.lit(1)).cast("double") for name, q in probs.items()}
        return {f"_{name}_{side}": place(pos) for name, pos in at.items()
                for side, place in (("lo", F.floor), ("hi", F.ceil))}

    counted = counts.where(F.col("_c") > 0).withColumn("_bin", value_bin(F.col(value_col)))
    block = [*group_cols, "_bin"]
    earlier = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*group_cols)
    bins = counted.groupBy(*block).agg(F.sum("_c").alias("_size")).select(
        *block,
        "_size",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_size").over(whole).alias("n"),
    )
    held = [(F.col("_offset") <= i) & (i < F.col("_offset") + F.col("_size")) for i in places().values()]
    upto = Window.partitionBy(*block).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = (
        counted.join(bins.where(reduce(or_, held)).drop("_size"), block, "inner")
        .withColumn("_hi", F.col("_offset") + F.sum("_c").over(upto) - F.lit(1))
        .withColumn("_lo", F.col("_hi") - F.col("_c") + F.lit(1))
    )
    aggs = [F.first("n").alias("n")]
    for name, i in places().items():
        hit = (F.col("_lo") <= i) & (i <= F.col("_hi"))
        aggs.append(F.max(F.when(hit, F.col(value_col))).alias(name))
    stats = ranked.groupBy(*group_cols).agg(*aggs)
    out = [F.col(c) for c in group_cols] + [F.col("n").cast("bigint").alias("n")]
    for name, q in probs.items():
        pos = F.lit(q) * (F.col("n") - F.lit(1)).cast("double")
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        frac = pos - F.floor(pos)
        out.append(F.when(hi == lo, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return stats.select(*out)


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles per group with a mergeable sketch (``percentile_approx``).

    With ``accuracy`` 10,000 the rank error is at most n/10,000, inside a 1%
    rank tolerance. ``n`` is exact. Values are order statistics, not
    interpolated. Groups without non-NULL values are absent.
    """
    names = list(probs)
    sketch = F.percentile_approx(value_col, [probs[k] for k in names], accuracy)
    stats = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
    )
    return stats.select(
        *group_cols,
        F.col("n").cast("bigint").alias("n"),
        *[F.col("_q")[i].alias(k) for i, k in enumerate(names)],
    )
