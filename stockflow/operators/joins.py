"""Join helpers: dimension sides left to the planner's size check, and one-row attaches."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dimension(df: DataFrame) -> DataFrame:
    """A dimension side of a join, left to the planner's size check.

    Catalyst broadcasts a side whose estimated size (parquet file statistics; an aggregate
    is never larger than its input) is below spark.sql.autoBroadcastJoinThreshold, and
    adaptive execution re-checks with the measured size at runtime. Beyond the threshold
    the join sort-merges and adaptive execution splits skewed partitions of the large
    side, so a hot key never lands whole in one task. No extra job is run."""
    return df


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row of df, each as
    a scalar subquery: the aggregate runs once on its own, with no join."""
    return df.withColumns({c: one_row.select(c).scalar() for c in one_row.columns})
