"""Archive selection: which quarterly archives to take, and which are not held yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import top_k


def _quarter_number(d: dt.date) -> int:
    return d.year * 4 + (d.month - 1) // 3


def latest_quarters(archives: DataFrame, as_of: dt.date, n: int = 3, lookback: int = 12) -> DataFrame:
    """The newest `n` published quarters among the `lookback` quarters before `as_of`'s quarter.

    Only archives in a year/quarter directory (quarter_dir Q1..Q4) count; missing quarters are
    skipped and not counted. The listing is one row per archive, so the quarter totals are
    small and the top-n runs on at most n rows.
    """
    last = _quarter_number(as_of) - 1
    first = last - (lookback - 1)
    quarter = F.regexp_extract(F.col("quarter_dir"), r"^Q([1-4])\z", 1)
    candidates = (archives.filter(F.col("year").isNotNull() & (quarter != ""))
                  .select("archive_path", "year", quarter.cast("int").alias("quarter"))
                  .filter((F.col("year") * 4 + F.col("quarter") - 1).between(first, last)))
    per_quarter = candidates.groupBy("year", "quarter").agg(F.min("archive_path").alias("archive_path"))
    ranked = top_k(per_quarter, n, [F.col("year").desc(), F.col("quarter").desc()])
    return ranked.select("rank", "archive_path", "year", "quarter")


def archives_of_quarters(archives: DataFrame, quarters: DataFrame) -> DataFrame:
    """All listed archives of the given quarters (year, quarter), not only the first of each."""
    key = F.concat(F.lit("Q"), F.col("quarter").cast("string"))
    return archives.join(quarters.select("year", key.alias("quarter_dir")), ["year", "quarter_dir"], "left_semi").select("archive_path")


def latest_quarters_sql(as_of: dt.date, n: int = 3, lookback: int = 12) -> str:
    last = _quarter_number(as_of) - 1
    first = last - (lookback - 1)
    return f"""
    WITH c AS (SELECT year, CAST(substr(quarter_dir, 2) AS INTEGER) AS quarter, min(archive_path) AS archive_path
               FROM ledger_archives WHERE year IS NOT NULL AND regexp_full_match(quarter_dir, 'Q[1-4]')
               GROUP BY 1, 2)
    SELECT CAST(row_number() OVER (ORDER BY year DESC, quarter DESC) AS INTEGER) AS rank, archive_path, year, quarter
    FROM c WHERE year * 4 + quarter - 1 BETWEEN {first} AND {last}
    ORDER BY year DESC, quarter DESC LIMIT {n}
    """


def new_archives(listing: DataFrame, held: DataFrame) -> DataFrame:
    """Listed archives whose exact path is not in the held manifest."""
    return (listing.join(held.select("archive_path"), "archive_path", "left_anti")
            .select("archive_path", "year", "quarter_dir"))


NEW_ARCHIVES_SQL = """
SELECT archive_path, year, quarter_dir FROM ledger_archives
WHERE archive_path NOT IN (SELECT archive_path FROM held_archives WHERE archive_path IS NOT NULL)
"""
