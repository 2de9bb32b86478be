"""Streaming jobs: split input into arrivals, stop and restart, and compare with the batch result."""

import pyarrow.parquet as pq
import pytest

from oracle import assert_same
from quarterbook.operators import fact_analytics as fa
from quarterbook.plans import archive_jobs as aj
from quarterbook.plans import ledger_jobs as lj
from quarterbook.sources.tables import read_table
from quarterbook.streaming import archive_stream, ledger_stream, totals_stream


def land(table, folder, name, parts, order_by=None):
    """Write a table into `folder` as `parts` files, in arrival order when `order_by` is given."""
    import os
    os.makedirs(folder, exist_ok=True)
    if order_by:
        table = table.sort_by(order_by)
    n = table.num_rows
    step = max(1, -(-n // parts))
    files = []
    for i in range(0, n, step):
        path = f"{folder}/{name}_{i // step:04d}.parquet"
        files.append((path, table.slice(i, step)))
    return files


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_ledger_stream_restart_equals_batch(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    members = pq.read_table(f"{base}/ledger_members.parquet")
    files = land(members, f"{scratch}/landing", "ledger_members", 4, order_by="received_at")
    lines = read_table(spark, base, "ledger_lines")
    landed = f"{scratch}/lines/ledger_lines.parquet"  # each part of the lines lands just before its members
    cutoff = files[1][1]["member_id"].to_pylist() + files[0][1]["member_id"].to_pylist()
    lines.filter(lines["member_id"].isin(cutoff)).write.parquet(landed)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for path, part in files[:2]:
        pq.write_table(part, path)
    ledger_stream.run_until_caught_up(
        ledger_stream.start_ledger_ingest(spark, f"{scratch}/landing", f"{scratch}/lines", out, ck, max_files_per_trigger=1))
    first = ledger_stream.staged_so_far(spark, out).count()
    lines.filter(~lines["member_id"].isin(cutoff)).write.mode("append").parquet(landed)
    for path, part in files[2:]:
        pq.write_table(part, path)
    ledger_stream.run_until_caught_up(
        ledger_stream.start_ledger_ingest(spark, f"{scratch}/landing", f"{scratch}/lines", out, ck))
    got = rows(ledger_stream.staged_so_far(spark, out))
    assert 0 < first < len(got)
    assert_same(got, rows(lj.process_ledger_files(spark, base)))
    ledger_stream.run_until_caught_up(
        ledger_stream.start_ledger_ingest(spark, f"{scratch}/landing", f"{scratch}/lines", out, ck))
    assert len(rows(ledger_stream.staged_so_far(spark, out))) == len(got)


def test_totals_stream_with_late_lines(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    facts = pq.read_table(f"{base}/wh_expenses.parquet")
    files = land(facts, f"{scratch}/landing", "wh_expenses", 3, order_by=None)
    files = list(reversed(files))
    out, ck = f"{scratch}/totals", f"{scratch}/ck"
    pq.write_table(files[0][1], files[0][0])
    totals_stream.run_until_caught_up(totals_stream.start_period_totals(spark, f"{scratch}/landing", out, ck))
    for path, part in files[1:]:
        pq.write_table(part, path)
    totals_stream.run_until_caught_up(totals_stream.start_period_totals(spark, f"{scratch}/landing", out, ck))
    totals_stream.run_until_caught_up(totals_stream.start_period_totals(spark, f"{scratch}/landing", out, ck))
    expected = rows(fa.operator_period_totals(read_table(spark, base, "wh_expenses")))
    assert_same(rows(totals_stream.current_totals(spark, out)), expected)


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_archive_stream_once(spark, data_root, scratch, folder):
    base = f"{data_root}/{folder}"
    blobs = pq.read_table(f"{base}/archive_blobs.parquet")
    files = land(blobs, f"{scratch}/landing", "archive_blobs", 2)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    for path, part in files:
        pq.write_table(part, path)
    for _ in range(2):
        archive_stream.run_until_caught_up(
            archive_stream.start_archive_ingest(spark, f"{scratch}/landing", out, ck, max_files_per_trigger=1))
    assert_same(rows(archive_stream.staged_so_far(spark, out)), rows(aj.ingest_archive_blobs(spark, base)))


def test_streams_read_tables_stored_as_directories(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    spark.read.parquet(f"{base}/wh_expenses.parquet").repartition(3).write.parquet(f"{scratch}/tables/wh_expenses.parquet")
    out, ck = f"{scratch}/totals", f"{scratch}/ck"
    totals_stream.run_until_caught_up(totals_stream.start_period_totals(spark, f"{scratch}/tables", out, ck))
    expected = rows(fa.operator_period_totals(read_table(spark, base, "wh_expenses")))
    assert_same(rows(totals_stream.current_totals(spark, out)), expected)
