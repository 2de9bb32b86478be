"""Date expressions: period texts, dates from archive paths and calendar quarters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted period spellings, tried in order. The time part of a timestamp is dropped.
PERIOD_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy")
PERIOD_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_period(text: Column) -> Column:
    """Period text as a date: ISO date, then ISO timestamp, then day/month/year; else null.

    Parsing is strict: '2024-02-30' or '31/13/2022' give null rather than a rolled-over date.
    Dates are kept as written, not moved to a quarter boundary.
    """
    return F.coalesce(
        F.try_to_date(text, PERIOD_DATE_FORMATS[0]),
        F.to_date(F.try_to_timestamp(text, F.lit(PERIOD_TIMESTAMP_FORMAT))),
        F.try_to_date(text, PERIOD_DATE_FORMATS[1]),
    )


# The first directory of exactly four digits and the directory right after it. Whole
# directories are skipped lazily from the start, so the earliest four-digit directory wins; both
# parts must end in '/', so the archive's own file name never counts as a directory.
YEAR_AND_NEXT_DIR = r"^(?:[^/]*/)*?([0-9]{4})/([^/]*)/"


def period_from_path(archive_path: Column) -> Column:
    """Reporting date from an archive's directories, for files without a period column.

    The first directory of exactly four digits is the year; the directory right after it gives
    the day: Q1..Q4 the quarter's last day, any other name 1 January. Null without such a pair.
    """
    year = F.regexp_extract(archive_path, YEAR_AND_NEXT_DIR, 1)
    after = F.regexp_extract(archive_path, YEAR_AND_NEXT_DIR, 2)
    quarter = F.regexp_extract(after, r"^Q([1-4])\z", 1)
    y = year.try_cast("int")
    return (F.when(year == "", F.lit(None).cast("date"))
            .when(quarter != "", F.last_day(F.make_date(y, quarter.try_cast("int") * 3, F.lit(1))))
            .otherwise(F.make_date(y, F.lit(1), F.lit(1))))


def quarter_index(date: Column) -> Column:
    """A running quarter number, 4 * year + quarter, so consecutive quarters differ by 1."""
    return F.year(date) * 4 + F.quarter(date)


def quarter_start(date: Column) -> Column:
    """First day of the calendar quarter containing the date."""
    return F.trunc(date, "quarter")
