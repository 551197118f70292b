"""Running totals over a whole table without bringing it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import staged


def running_totals(table: DataFrame, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``totals``, the sum of its expression over all earlier rows in ``order``.

    Rows are dealt out in ranges. Each range sums its own rows, and only one row per range is summed
    across ranges. ``order`` should be unique, so that reruns agree and no value fills a range alone.
    """
    runs = staged(table.repartitionByRange(*order).withColumn("_run", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    per_run = runs.groupBy("_run").agg(*(F.sum(e).alias(f"_{n}") for n, e in totals.items()))
    before = per_run.select("_run", *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in totals))
    within = Window.partitionBy("_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = runs.join(F.broadcast(before), "_run").withColumns(
        {n: F.col(f"_{n}") + F.coalesce(F.sum(e).over(within), F.lit(0)) for n, e in totals.items()})
    return summed.drop("_run", *(f"_{n}" for n in totals))
