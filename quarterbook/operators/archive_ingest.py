"""Staging of ledger members read straight from ZIP archives, and the per-member ingest report.

The byte-level scan (sources.zip_archives) emits one row per data line with its fields as an
array; here the member header picks the ledger columns out of those arrays and the common
per-file ledger rules of `ledger.stage_lines` apply with the archive and the member's place in it as the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import period_from_path
from ..functions.text import normalize_header_field
from ..sources.zip_archives import MEMBER_KEYS, PARSED, UNREADABLE_ARCHIVE
from .ledger import header_map_columns, stage_lines

FILE_KEYS = MEMBER_KEYS
MISSING_COLUMNS, NO_ROWS, LOADED = "missing_columns", "no_rows", "loaded"

STAGED_ARCHIVE_COLUMNS = [*FILE_KEYS, "line_no", "registry_id", "account", "description",
                          "amount", "period"]


def archive_member_files(scan: DataFrame) -> DataFrame:
    """Per parsed table member: whether its header is usable, its period source and column slots."""
    members = (scan.filter((F.col("kind") == "member") & (F.col("status") == PARSED))
               .select(*FILE_KEYS, "path", F.transform("header", normalize_header_field).alias("norm")))
    period_col, usable = header_map_columns(F.col("norm"))

    def slot(name):
        return F.array_position(F.col("norm"), name).cast("int")

    return members.select(
        *FILE_KEYS, F.coalesce(usable, F.lit(False)).alias("usable"),
        period_col.isNotNull().alias("has_period_column"),
        period_from_path(F.col("path")).alias("path_period"),
        F.when(period_col.isNotNull(), F.array_position(F.col("norm"), period_col).cast("int")).alias("i_data"),
        slot("REG_ANS").alias("i_reg"), slot("CD_CONTA_CONTABIL").alias("i_acc"),
        slot("DESCRICAO").alias("i_desc"), slot("VL_SALDO_FINAL").alias("i_vl"))


def archive_line_table(scan: DataFrame, files: DataFrame) -> DataFrame:
    """Data rows of usable members with the ledger columns taken from their header slots."""
    lines = scan.filter(F.col("kind") == "line").select(*FILE_KEYS, "line_no", "fields")
    usable = files.filter(F.col("usable"))

    def field(slot):
        return F.get(F.col("fields"), F.col(slot) - 1)

    return lines.join(usable, FILE_KEYS, "inner").select(
        *FILE_KEYS, "line_no",
        F.when(F.col("i_data").isNotNull(), field("i_data")).alias("data"),
        field("i_reg").alias("reg_ans"), field("i_acc").alias("account_raw"),
        field("i_desc").alias("descricao"), field("i_vl").alias("vl"))


def stage_archives(scan: DataFrame) -> DataFrame:
    """Staged leaf-level expense lines of every usable member of every readable archive."""
    files = archive_member_files(scan)
    lines = archive_line_table(scan, files)
    period_files = files.filter(F.col("usable")).select(*FILE_KEYS, "has_period_column", "path_period")
    return stage_lines(lines, period_files, FILE_KEYS).select(*STAGED_ARCHIVE_COLUMNS)


def ingest_report(scan: DataFrame, staged: DataFrame) -> DataFrame:
    """One status row per unreadable archive and per member, with the rows staged from it."""
    archives = (scan.filter((F.col("kind") == "archive") & (F.col("status") == UNREADABLE_ARCHIVE))
                .select("blob_id", "member_name",
                        "status", F.lit(0).cast("bigint").alias("staged_rows")))
    counts = staged.groupBy(*FILE_KEYS).agg(F.count("*").alias("_n"))
    files = archive_member_files(scan).select(*FILE_KEYS, "usable")
    members = (scan.filter(F.col("kind") == "member").select(*FILE_KEYS, "status")
               .join(files, FILE_KEYS, "left").join(counts, FILE_KEYS, "left"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("status") != PARSED, F.col("status"))
              .when(~F.coalesce(F.col("usable"), F.lit(False)), F.lit(MISSING_COLUMNS))
              .when(n == 0, F.lit(NO_ROWS))
              .otherwise(F.lit(LOADED)))
    return archives.unionByName(members.select("blob_id", "member_name", status.alias("status"), n.alias("staged_rows")))
