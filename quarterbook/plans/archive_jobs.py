"""Jobs over the archive listing, the held manifest and the raw ZIP archives of a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import archive_ingest, archives
from ..session import new_run_dir
from ..sources import zip_archives
from ..sources.files import write_parquet
from ..sources.tables import read_table

# Standard parameters of the quarter selection report.
DEFAULT_AS_OF = dt.date(2021, 10, 1)
DEFAULT_QUARTERS = 3


def latest_quarters(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                    n: int = DEFAULT_QUARTERS) -> DataFrame:
    return archives.latest_quarters(read_table(spark, base_dir, "ledger_archives"), as_of, n)


def new_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    return archives.new_archives(read_table(spark, base_dir, "ledger_archives"),
                                 read_table(spark, base_dir, "held_archives"))


def decode_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return zip_archives.decode_members(read_table(spark, base_dir, "archive_blobs"))


def scanned_archives(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Open every archive once and store the scan, so staging and reporting share it."""
    scan = zip_archives.scan_archives(read_table(spark, base_dir, "archive_blobs"))
    return write_parquet(scan, f"{out_dir}/scan")


def staged_archive_lines(spark: SparkSession, base_dir: str, out_dir: str):
    scan = scanned_archives(spark, base_dir, out_dir)
    staged = write_parquet(archive_ingest.stage_archives(scan), f"{out_dir}/staged")
    return scan, staged


def delimited_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    scan = scanned_archives(spark, base_dir, new_run_dir(spark, "delimited_scan"))
    return zip_archives.delimited_rows(scan)


def ingest_archive_blobs(spark: SparkSession, base_dir: str) -> DataFrame:
    _, staged = staged_archive_lines(spark, base_dir, new_run_dir(spark, "ingest_archive_blobs"))
    return staged.drop("member_no")


def ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    scan, staged = staged_archive_lines(spark, base_dir, new_run_dir(spark, "ingest_report"))
    return archive_ingest.ingest_report(scan, staged)
