"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: list[str], bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add `name`: the total of `value` over the group's rows that come earlier in (bucket, order).

    Only the rows of one bucket meet in a task; whole groups are summed a bucket at a time. `rows` is read
    twice, so it should be stored. Group columns and `bucket` may not be null.
    """
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    starts = buckets.select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return local.join(starts, keys).withColumn(name, F.col(name) + F.col("_start")).drop("_start")
