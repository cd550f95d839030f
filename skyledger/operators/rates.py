"""Values that hold from the day they are published until the next one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def latest_known(days: DataFrame, published: DataFrame, key: str, day: str) -> DataFrame:
    """For each row of ``days``, the values last published for its ``key`` on or before its ``day``.

    ``days`` has distinct pairs of ``key`` and ``day``; ``published`` has both
    and the values. Two rows published for one day count as one. Adds the
    values and ``known_on``, the day they are from; all null if there are none
    yet or ``key`` is null. Both sides are lined up by day instead of joined by
    range, so each key costs one sort of its calendar days, however many facts
    use them.
    """
    values = [name for name in published.columns if name not in (key, day)]
    once = published.where(F.col(key).isNotNull()).dropDuplicates([key, day])
    known = once.select(key, day, F.struct(F.col(day).alias("known_on"), *values).alias("_known"), F.lit(False).alias("_asked"))
    asked = days.select(key, day, F.lit(None).cast(known.schema["_known"].dataType).alias("_known"), F.lit(True).alias("_asked"))
    so_far = Window.partitionBy(key).orderBy(day, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined_up = known.unionByName(asked).withColumn("_known", F.last("_known", ignorenulls=True).over(so_far))
    return lined_up.where("_asked").select(key, day, "_known.*")
