"""ZIP archive ingest: built archives with edge cases, and a brute-force reader of the real ones."""

import csv
import io
import re
import zipfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarterbook.operators import archive_ingest
from quarterbook.plans import archive_jobs as aj
from quarterbook.sources import zip_archives

BLOB_SCHEMA = "blob_id bigint, path string, content binary, modified_at timestamp"
HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL"


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def blobs(spark, archives):
    import datetime as dt
    rows = [(i + 1, path, bytearray(content), dt.datetime(2024, 1, 1)) for i, (path, content) in enumerate(archives)]
    return spark.createDataFrame(rows, BLOB_SCHEMA)


def test_decode_utf8_bom_latin1(spark):
    text = "Provisão"
    archive = make_zip({"a.csv": text.encode("utf-8"), "b.TXT": b"\xef\xbb\xbf" + text.encode("utf-8"),
                        "c.txt": text.encode("latin-1"), "d.pdf": b"%PDF", "e.csv": b""})
    got = {r.member_name: r.text for r in zip_archives.decode_members(blobs(spark, [("2024/Q1/x.zip", archive)])).collect()}
    assert got == {"a.csv": text, "b.TXT": text, "c.txt": text, "e.csv": ""}


def test_scan_statuses_and_ragged_rows(spark):
    ledger_text = "\r\n".join([HEADER, "2024-01-01;1;41;Despesa;1,00", "", "2024-01-01;1;42;Despesa",
                               "2024-01-01;1;43;Despesa;1,00;extra", '2024-01-01;1;44;"Despesa; com separador";2,00'])
    good = make_zip({"a.CSV": ledger_text, "b.txt": "REG_ANS,CD_CONTA_CONTABIL\n1,41\n", "c.pdf": b"%PDF",
                     "d.txt": "one column only\nvalue\n", "e.csv": ""})
    corrupt = make_zip({"x.csv": ledger_text})[:40]  # made up for the test: a truncated archive
    df = blobs(spark, [("2024/Q1/1T2024.zip", good), ("2024/Q2/2T2024.zip", corrupt)])
    scan = zip_archives.scan_archives(df).cache()
    rows = {(r.member_name, r.line_no): r.fields for r in zip_archives.delimited_rows(scan).collect()}
    assert rows[("a.CSV", 2)] == ["2024-01-01", "1", "41", "Despesa", "1,00"]
    assert rows[("a.CSV", 3)] == ["2024-01-01", "1", "42", "Despesa", None]
    assert ("a.CSV", 4) not in rows
    assert rows[("a.CSV", 5)][3] == "Despesa; com separador"
    staged = archive_ingest.stage_archives(scan).cache()
    report = {(r.blob_id, r.member_name): (r.status, r.staged_rows)
              for r in archive_ingest.ingest_report(scan, staged).collect()}
    assert report == {(1, "a.CSV"): ("loaded", 3), (1, "b.txt"): ("missing_columns", 0),
                      (1, "c.pdf"): ("skipped_member", 0), (1, "d.txt"): ("no_table", 0),
                      (1, "e.csv"): ("no_table", 0), (2, None): ("unreadable_archive", 0)}
    amounts = sorted((r.account, r.amount) for r in staged.collect())
    assert amounts == [("41", Decimal("1.0000")), ("42", None), ("44", Decimal("2.0000"))]


def test_period_from_blob_path_when_no_column(spark):
    text = "REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_FINAL\n7;41;Eventos;1,00\n"
    df = blobs(spark, [("2023/Q3/3T2023.zip", make_zip({"a.csv": text})), ("avulsos/x.zip", make_zip({"a.csv": text}))])
    got = [(r.blob_id, r.period) for r in archive_ingest.stage_archives(zip_archives.scan_archives(df)).collect()]
    assert got == [(1, "2023-09-30")]


# Brute-force reading of the archives, written directly from the ledger rules.

KEYWORDS = re.compile("EVENTO|SINISTRO|DESPESA|PROVIS", re.I)
PLAIN = re.compile(r"-?[0-9]+(\.[0-9]+)?")
ID = re.compile(r"([+-]?[0-9]+)(\.([0-9]+))?")


def _decode(b):
    try:
        t = b.decode("utf-8")
        return t[1:] if t.startswith("\ufeff") else t
    except UnicodeDecodeError:
        return b.decode("latin-1")


def _money(v, plain):
    if v is None:
        return None
    if plain:
        return Decimal(v).quantize(Decimal("0.0001"))
    c = v.replace("R$", "").strip().replace(".", "").replace(",", ".")
    return Decimal(c).quantize(Decimal("0.0001")) if PLAIN.fullmatch(c) else Decimal(0)


def _id(v):
    if v is None:
        return None
    m = ID.fullmatch(v.strip())
    if not m or (m.group(3) and set(m.group(3)) != {"0"}):
        return None
    n = int(m.group(1))
    return n if -2**63 <= n < 2**63 else None


def _path_period(path):
    dirs = path.split("/")[:-1]
    for i, d in enumerate(dirs):
        if re.fullmatch("[0-9]{4}", d):
            if i + 1 >= len(dirs):
                return None
            q = {"Q1": "03-31", "Q2": "06-30", "Q3": "09-30", "Q4": "12-31"}.get(dirs[i + 1], "01-01")
            return f"{d}-{q}"
    return None


def brute_force_stage(blob_rows):
    out = []
    for blob_id, path, content in blob_rows:
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except Exception:
            continue
        for name in z.namelist():
            if not name.lower().endswith((".csv", ".txt")):
                continue
            lines = [ln.rstrip("\r") for ln in _decode(z.read(name)).split("\n")]
            lines = [ln for ln in lines if ln.strip()]
            if not lines:
                continue
            sep = ";" if len(next(csv.reader([lines[0]], delimiter=";"))) > 1 else ","
            header = next(csv.reader([lines[0]], delimiter=sep))
            if len(header) < 2:
                continue
            norm = [h.replace('"', "").strip().upper() for h in header]
            if not {"REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_FINAL"} <= set(norm):
                continue
            pcol = next((h for h in norm if h in ("DATA", "DT_FIM_EXERCICIO")), None)
            if pcol is None and _path_period(path) is None:
                continue
            rows = []
            for no, f in enumerate(csv.reader(lines[1:], delimiter=sep), start=2):
                if len(f) > len(norm):
                    continue
                f = [x if x != "" else None for x in f] + [None] * (len(norm) - len(f))
                rows.append((no, dict(zip(norm, f))))
            codes = {r["CD_CONTA_CONTABIL"].strip() for _, r in rows if r["CD_CONTA_CONTABIL"] and r["CD_CONTA_CONTABIL"].strip()}
            parents = {c for c in codes if any(o != c and o.startswith(c) for o in codes)}
            plain = all(r["VL_SALDO_FINAL"] is None or PLAIN.fullmatch(r["VL_SALDO_FINAL"]) for _, r in rows)
            for no, r in rows:
                acc = r["CD_CONTA_CONTABIL"].strip() if r["CD_CONTA_CONTABIL"] is not None else None
                if acc in parents or not (r["DESCRICAO"] and KEYWORDS.search(r["DESCRICAO"])):
                    continue
                period = r[pcol] if pcol else _path_period(path)
                out.append((blob_id, name, no, _id(r["REG_ANS"]), acc, r["DESCRICAO"],
                            _money(r["VL_SALDO_FINAL"], plain), period))
    return sorted(out, key=lambda t: (t[0], t[1], t[2]))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_ingest_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    table = pq.read_table(f"{base}/archive_blobs.parquet", columns=["blob_id", "path", "content"]).to_pylist()
    expected = brute_force_stage([(r["blob_id"], r["path"], r["content"]) for r in table])
    got = sorted((tuple(r) for r in aj.ingest_archive_blobs(spark, base).collect()), key=lambda t: (t[0], t[1], t[2]))
    assert got == expected
    assert len(got) > 0


def test_archive_and_loose_files_from_a_folder(spark, scratch):
    import os
    text = HEADER + "\n2024-03-31;9;41;Eventos;1,50\n2024-03-31;9;4;Eventos;9,00\n"
    os.makedirs(f"{scratch}/arch/2024/Q1")
    with open(f"{scratch}/arch/2024/Q1/1T2024.zip", "wb") as fh:
        fh.write(make_zip({"a.csv": text}))
    with open(f"{scratch}/arch/2024/Q1/broken.zip", "wb") as fh:
        fh.write(b"PK\x03\x04 made up for the test: not a real archive")
    os.makedirs(f"{scratch}/loose/2024/Q2")
    with open(f"{scratch}/loose/2024/Q2/b.TXT", "w", encoding="latin-1") as fh:
        fh.write(text.replace("Eventos", "Provisão"))
    arch = zip_archives.read_archive_folder(spark, f"{scratch}/arch")
    scan = zip_archives.scan_archives(arch)
    staged = [(r.member_name, r.account, r.amount, r.period) for r in archive_ingest.stage_archives(scan).collect()]
    assert staged == [("a.csv", "41", Decimal("1.5000"), "2024-03-31")]
    report = sorted((r.status, r.staged_rows) for r in archive_ingest.ingest_report(scan, archive_ingest.stage_archives(scan)).collect())
    assert report == [("loaded", 1), ("unreadable_archive", 0)]
    loose = archive_ingest.stage_archives(zip_archives.scan_loose_files(spark, f"{scratch}/loose"))
    assert [(r.member_name, r.description, r.period) for r in loose.collect()] == [("b.TXT", "Provisão", "2024-03-31")]


def test_member_with_bad_crc_is_reported_and_skipped(spark):
    good = HEADER + "\n2024-01-01;1;41;Eventos;1,00\n"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_STORED) as z:
        z.writestr("a.csv", good)
        z.writestr("b.csv", good)
    data = bytearray(buf.getvalue())
    # Made up for the test: flip one stored byte of the second member so its CRC check fails.
    start = data.index(b"b.csv") + len("b.csv")
    pos = data.index(b"Eventos", start)
    data[pos] ^= 0x20
    df = blobs(spark, [("2024/Q1/1T2024.zip", bytes(data))])
    scan = zip_archives.scan_archives(df)
    report = {(r.member_name, r.status, r.staged_rows)
              for r in archive_ingest.ingest_report(scan, archive_ingest.stage_archives(scan)).collect()}
    assert report == {("a.csv", "loaded", 1), ("b.csv", "unreadable_member", 0)}


def test_odd_rows_of_one_member_never_stop_the_others(spark):
    import io
    import zipfile

    def blob(text):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as archive:
            archive.writestr("a.csv", text)
        return bytearray(out.getvalue())

    # Deliberately corrupted rows: a lone carriage return, an open quote, and a very long field.
    odd = 'A;B\r\nx\ry;1\r\n"open;2\r\n"say ""hi""";3\n' + "z" * 200_000 + ";4\n"
    blobs = spark.createDataFrame([(1, "p", blob(odd)), (2, "p", blob("A;B\n5;6\n"))], "blob_id long, path string, content binary")
    scan = zip_archives.scan_archives(blobs)
    lines = sorted((r.blob_id, r.line_no, r.fields) for r in scan.filter("kind = 'line'").collect())
    assert lines == [(1, 2, ["x\ry", "1"]), (1, 3, ["open;2", None]), (1, 4, ['say "hi"', "3"]), (1, 5, ["z" * 200_000, "4"]), (2, 2, ["5", "6"])]
    assert scan.filter("kind = 'member' and status = 'parsed'").count() == 2


def test_members_with_one_name_stay_apart(spark):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z, pytest.warns(UserWarning):
        z.writestr("a.csv", HEADER + "\n2024-01-01;1;41;Eventos;1,00\n")
        z.writestr("a.csv", HEADER + "\n2024-01-01;2;42;Eventos;2,00\n2024-01-01;2;43;Outros;2,00\n")
    scan = zip_archives.scan_archives(blobs(spark, [("2024/Q1/1T2024.zip", buf.getvalue())])).cache()
    assert sorted(r.fields[1] for r in zip_archives.delimited_rows(scan).collect()) == ["1", "2", "2"]
    report = archive_ingest.ingest_report(scan, archive_ingest.stage_archives(scan)).collect()
    assert [(r.member_name, r.status, r.staged_rows) for r in report] == [("a.csv", "loaded", 1)] * 2


def test_members_of_one_archive_are_dealt_over_tasks(spark):
    members = {f"{k}.csv": HEADER + f"\n2024-01-01;{k};41;Eventos;1,00\n" for k in range(100)}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members.items():
            z.writestr(name, text)
        z.comment = b"PK\x05 a comment"
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # the archive is small
    spark.conf.set(setting, "false")
    try:
        listed = zip_archives.archive_members(blobs(spark, [("2024/Q1/1T2024.zip", buf.getvalue())]))
        tasks = listed.withColumn("task", F.spark_partition_id()).groupBy("task").count().count()
    finally:
        spark.conf.set(setting, "true")
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert zip_archives.decode_members(blobs(spark, [("p", buf.getvalue())])).count() == 100


def test_lines_of_loose_files_are_numbered_over_all_their_parts(spark, scratch):
    lines = [f"2024-03-31;{k};41;Eventos;1,00" for k in range(5000)]
    with open(f"{scratch}/a.csv", "w") as fh:
        fh.write("\r\n".join([HEADER, "", *lines]))
    setting = "spark.sql.files.maxPartitionBytes"
    size = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        scan = zip_archives.scan_loose_files(spark, scratch).filter("kind = 'line'")
        assert scan.count() == 5000
        assert all(int(r.fields[1]) == r.line_no - 2 for r in scan.collect())
    finally:
        spark.conf.set(setting, size)
