"""A warehouse that follows a folder tree of ZIP archives: every archive is read once, when it arrives.

A batch stages its archives, keeps the lines that no earlier batch had, and reduces them to moments per
operator. Operators and summary are made from those moments and the registry, so an update costs as much
as its new archives, and the result equals one run over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.money import STORED_AMOUNT_TYPE
from ..operators import archive_ingest, ledger, registry, warehouse_load
from ..operators.moments import amount_moments, merge_moments, moment_statistics
from ..plans.ledger_jobs import dimension_table, fact_table
from ..sources.files import publish_tables, published_table
from ..sources.zip_archives import archive_rows, scan_archives
from .common import batch_path, read_batches, run_until_caught_up, write_batch

FILES = "path string, modificationTime timestamp, length long, content binary"  # what the binary file source gives
LINES = T.StructType().add("registry_id", "long").add("account", "string").add("description", "string").add(
    "amount", "decimal(18,4)").add("period", "string").add("batch_id", "long")
MOMENTS = T.StructType().add("registry_id", "long").add("lines", "long").add("amounts", "long").add(
    "total", "decimal(28,4)").add("squares", "double").add("batch_id", "long")
FACTS = T.StructType().add("registry_id", "long").add("period", "date").add("year", "integer").add("account", "string").add(
    "description", "string").add("amount", STORED_AMOUNT_TYPE)
GROUP = ["legal_name", "state"]


def named_operators(operator_ids: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Registry attributes of each operator id, shaped like enriched lines; several rows for repeated ids."""
    lines = operator_ids.withColumns({c: F.lit(None) for c in ("tax_id", "legal_name", "period", "year", "amount", "description", "account")})
    return registry.enrich_with_registry(lines, registry_rows)


def summary_of_moments(moments: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """The expense summary per legal name and state, with its number of lines, from moments per operator."""
    names = named_operators(moments.select("registry_id").distinct(), registry_rows).select("registry_id", *GROUP)
    merged = merge_moments(moments.join(names.filter(F.col("legal_name").isNotNull()), "registry_id"), GROUP)
    return merged.select(*GROUP, *moment_statistics(STORED_AMOUNT_TYPE), "lines")


def start_zip_ingest(spark: SparkSession, folder: str, registry_rows: DataFrame, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``folder``; tables and intermediate batches go under ``out_dir``.

    Archives and members that cannot be read are reported under ``report`` and passed over. A batch that is
    run again after a failure replaces its own output. The registry must not be empty, and should stay the
    same over the life of ``out_dir``: facts keep the operators that were known when they arrived.
    """
    if registry_rows.isEmpty():
        raise registry.EmptyRegistryError("the operator registry has no rows")
    reader = spark.readStream.format("binaryFile").schema(FILES).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def earlier(name: str, schema: T.StructType, batch_id: int) -> DataFrame:
        return read_batches(spark, f"{out_dir}/{name}", schema).filter(F.col("batch_id") < batch_id).drop("batch_id")

    def written(rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        write_batch(rows, f"{out_dir}/{name}", batch_id)
        return spark.read.schema(rows.schema).parquet(batch_path(f"{out_dir}/{name}", batch_id))

    def update(batch: DataFrame, batch_id: int) -> None:
        scan = written(scan_archives(batch), "scan", batch_id)
        staged = written(archive_ingest.stage_archives(scan), "staged", batch_id)
        write_batch(archive_ingest.ingest_report(scan, staged), f"{out_dir}/report", batch_id)
        new = written(ledger.distinct_lines(staged).subtract(earlier("lines", LINES, batch_id)), "lines", batch_id)
        moments = written(amount_moments(new, ["registry_id"]), "moments", batch_id).unionByName(earlier("moments", MOMENTS, batch_id))
        operators = dimension_table(named_operators(moments.select("registry_id").distinct(), registry_rows))
        write_batch(fact_table(registry.enrich_with_registry(ledger.parsed_lines(new), registry_rows), operators),
                    f"{out_dir}/expenses", batch_id)
        publish_tables(f"{out_dir}/warehouse", {"operators": operators, "summary": summary_of_moments(moments, registry_rows)})

    writer = archive_rows(reader.load(folder), folder).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def warehouse_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The current operators, expenses and summary."""
    tables = {name: published_table(spark, f"{out_dir}/warehouse", name) for name in ("operators", "summary")}
    return tables | {"expenses": read_batches(spark, f"{out_dir}/expenses", FACTS)}


def update_from_folder(spark: SparkSession, folder: str, registry_rows: DataFrame, state_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the archives that ``state_dir`` has not seen yet and return the summary."""
    run_until_caught_up(start_zip_ingest(spark, folder, registry_rows, f"{state_dir}/out", f"{state_dir}/checkpoint", max_files_per_trigger))
    return warehouse_tables(spark, f"{state_dir}/out")["summary"]
