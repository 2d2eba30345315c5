"""Running totals over ordered rows, without one task per group.

A window over a contig puts all of its rows in one task.  Here the rows are
dealt by ranges of group and order, each range gets its own total, and only
these totals (one row per range and group) are added up in order.  A row's
running value is then that of the ranges before, plus the rows before it in
its own range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize

COMBINE = {"sum": F.sum, "max": F.max}


def in_ranges(rows: DataFrame, group: list[str], order: list[str], ranges: int | None = None) -> DataFrame:
    """``rows`` stored in ranges of ``group`` and ``order``, whose number is in ``_range``; equal keys share one.

    Without ``ranges``, Spark chooses how many there are by the size of the rows.
    """
    count = [] if ranges is None else [ranges]
    return materialize(rows.repartitionByRange(*count, *group, *order).withColumn("_range", F.spark_partition_id()))


def running(rows: DataFrame, group: list[str], order: list[str], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add running totals over the rows before each one in its group.

    ``rows`` come from :func:`in_ranges`; keys are not null.  ``totals`` gives
    each new column as ("sum" or "max", value); it is null for the first row.
    ``order`` should tell rows apart, else equal ones come in any order.
    """
    ranges = rows.groupBy(*group, "_range").agg(
        *[COMBINE[how](value).alias(f"_all_{name}") for name, (how, value) in totals.items()])
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*group, "_range", *[
        COMBINE[how](f"_all_{name}").over(earlier).alias(f"_all_{name}") for name, (how, _) in totals.items()])
    before = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.join(ranges, [*group, "_range"])
    for name, (how, value) in totals.items():
        here, rest = COMBINE[how](value).over(before), F.col(f"_all_{name}")
        both = F.greatest(here, rest) if how == "max" else F.coalesce(here + rest, here, rest)
        joined = joined.withColumn(name, both)
    return joined.select(*rows.columns, *totals)
