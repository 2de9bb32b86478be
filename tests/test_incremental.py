"""Incremental refresh: reruns add nothing, and a restart after a stop repeats no line."""

from oracle import assert_same
from quarterbook.plans import incremental


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rerun_adds_nothing(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    first = rows(incremental.refresh_new_archives(spark, base, scratch))
    assert first
    assert rows(incremental.refresh_new_archives(spark, base, scratch)) == []
    stored = spark.read.parquet(f"{scratch}/staged").drop("archive_path")
    assert_same(rows(stored), first)


def test_restart_after_stop_before_manifest(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    done = rows(incremental.refresh_new_archives(spark, base, f"{scratch}/a"))
    # A stop after the staged lines were written but before the manifest was appended leaves
    # the staged folder of a state without a manifest; the restart must rewrite, not add.
    spark.read.parquet(f"{scratch}/a/staged").write.partitionBy("archive_path").parquet(f"{scratch}/b/staged")
    again = rows(incremental.refresh_new_archives(spark, base, f"{scratch}/b"))
    assert_same(again, done)
    assert_same(rows(spark.read.parquet(f"{scratch}/b/staged").drop("archive_path")), done)
