"""Count, total and spread of amounts per group, in a form that merges without loss.

A table of moments stands for any number of lines. Merging two of them gives what one pass over all
their lines would give, so totals, means and deviations can grow by the lines of new archives alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOMENTS = ["lines", "amounts", "total", "squares"]
TOTAL_TYPE = "decimal(28,4)"


def amount_moments(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: lines, non-null amounts, their total and their summed squared distances from their mean."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("lines"), F.count("amount").alias("amounts"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL_TYPE).alias("total"),
        F.coalesce(F.var_pop("amount") * F.count("amount"), F.lit(0.0)).alias("squares"))


def merge_moments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row of moments per group from any number of parts.

    Each part adds its own spread and its mean's distance from the group's mean. Means are compared as
    decimals before they are squared, so equal amounts have no spread however large they are.
    """
    group = Window.partitionBy(*keys)
    mean = F.try_divide(F.sum("total").over(group), F.sum("amounts").over(group))
    distance = (F.try_divide(F.col("total"), F.col("amounts")) - mean).cast("double")
    return parts.withColumn("between", F.coalesce(F.col("amounts") * distance * distance, F.lit(0.0))).groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.sum("amounts").alias("amounts"), F.sum("total").cast(TOTAL_TYPE).alias("total"),
        (F.sum("squares") + F.sum("between")).alias("squares"))


def moment_statistics(kind: str) -> list[Column]:
    """Columns total, mean and stddev (sample deviation) of a table of moments, rounded to cents."""
    deviation = F.when(F.col("amounts") > 1, F.sqrt(F.col("squares") / (F.col("amounts") - 1)))
    return [F.round("total", 2).cast(kind).alias("total"),
            F.round(F.try_divide(F.col("total"), F.col("amounts")), 2).cast(kind).alias("mean"),
            F.round(deviation, 2).cast(kind).alias("stddev")]
