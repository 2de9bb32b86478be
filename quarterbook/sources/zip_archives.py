"""Raw ZIP archives: find their members, inflate and decode each in its own task, split it into rows.

Only the directory at the end of an archive is read to list its members; each member's bytes are then
cut out and dealt over the tasks, so one archive with many members is worked on by many of them.
Everything after the byte-level work (header mapping, leaf accounts, money format, periods) runs as
Spark operators on the emitted rows. The task code is built as self-contained closures so executors
need nothing of this package on their path. Rows are yielded in bounded batches.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import has_table_extension
from .delimited_files import BYTE_ORDER_MARK, decoded, first_line, number_lines, raw_lines
from .files import stored

# Status of an archive or member in the ingest report.
UNREADABLE_ARCHIVE = "unreadable_archive"
UNREADABLE_MEMBER = "unreadable_member"
SKIPPED_MEMBER = "skipped_member"
NO_TABLE = "no_table"
PARSED = "parsed"

DECODED_SCHEMA = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("text", T.StringType()),
])

SCAN_SCHEMA = T.StructType([
    T.StructField("blob_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("member_no", T.IntegerType()),  # place in the archive; names may repeat
    T.StructField("member_name", T.StringType()),
    T.StructField("kind", T.StringType()),        # 'archive', 'member' or 'line'
    T.StructField("status", T.StringType()),      # for archive and member rows
    T.StructField("line_no", T.IntegerType()),    # for line rows; the header is line 1
    T.StructField("header", T.ArrayType(T.StringType())),  # for member rows
    T.StructField("fields", T.ArrayType(T.StringType())),  # for line rows
])

#: What tells members apart.
MEMBER_KEYS = ["blob_id", "member_no", "member_name"]

# A batch leaves its task at so many rows or characters, whichever comes first.
BATCH_ROWS = 20000
BATCH_CHARS = 1 << 24


#: What the end of an archive holds beside its directory: the end record with the longest comment.
END_BYTES = 22 + 65_535 + 20


def _directory_functions():
    """Executor-side functions that list an archive's members from its last bytes."""
    import bisect
    import io
    import struct
    import zipfile

    import pyarrow as pa

    def directory_bytes(end, size):
        """How many bytes from its end an archive's directory starts; the whole archive for 64-bit ones."""
        at = end.rfind(b"PK\x05\x06")
        if at < 0 or at + 22 > len(end):
            return 0
        entries, length, offset = struct.unpack("<HII", end[at + 10:at + 20])
        return size if 0xFFFFFFFF in (length, offset) or entries == 0xFFFF else min(size, length + len(end) - at)

    def entries(end, size):
        """Members in order: name, method (-1 if encrypted), checksum, packed size, and bounds of their records."""
        try:
            archive = zipfile.ZipFile(io.BytesIO(end))
        except Exception:
            return None
        before = size - len(end)
        starts = sorted(info.header_offset + before for info in archive.infolist()) + [archive.start_dir + before]
        out = []
        for number, info in enumerate(archive.infolist()):
            start = info.header_offset + before
            if not info.is_dir():
                out.append({"member_no": number, "member_name": info.filename,
                            "method": -1 if info.flag_bits & 1 else info.compress_type, "crc": info.CRC,
                            "packed": info.compress_size, "start": start,
                            "length": max(0, starts[bisect.bisect_right(starts, start)] - start) if start < starts[-1] else 0})
        return out

    def each(function, kind):
        return lambda ends, sizes: pa.array([None if end.as_py() is None else function(end.as_py(), size.as_py())
                                             for end, size in zip(ends, sizes)], kind)

    numbers = [("method", pa.int32()), ("crc", pa.int64()), ("packed", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]
    entry = pa.struct([("member_no", pa.int32()), ("member_name", pa.string()), *numbers])
    return each(directory_bytes, pa.int64()), each(entries, pa.list_(entry))


def archive_members(blobs: DataFrame) -> DataFrame:
    """Every member of every archive with its packed bytes, dealt over the tasks.

    An archive that cannot be opened, or holds no member, gives one row without a member. Members
    that are no tables come without their bytes.
    """
    directory_bytes, entries = _directory_functions()
    size = F.octet_length("content").cast("long")
    entry_type = ("array<struct<member_no int, member_name string, method int, crc long, packed long, start long, length long>>")

    def end(length: Column) -> Column:
        taken = F.least(length, size)
        return F.substring("content", (size - taken + 1).cast("int"), taken.cast("int"))

    listed = blobs.withColumn("_directory", F.arrow_udf(directory_bytes, "long")(end(F.lit(END_BYTES)), size)).withColumn(
        "_entries", F.arrow_udf(entries, entry_type)(end(F.col("_directory")), size))
    members = listed.select("blob_id", "path", "content", F.col("_entries").isNotNull().alias("opened"), F.explode_outer("_entries").alias("m"))
    record = F.substring("content", (F.col("m.start") + 1).cast("int"), F.col("m.length").cast("int"))
    return members.select("blob_id", "path", "opened", "m.member_no", "m.member_name", "m.method", "m.crc", "m.packed",
                          F.when(has_table_extension(F.col("m.member_name")), record).alias("record")).repartition(
                              F.col("blob_id"), F.col("member_no"))


def _task_functions():
    """Build the executor-side functions; everything they use is defined in this closure."""
    import bz2
    import re
    import struct
    import zlib

    import pandas as pd

    def decode(data):
        """UTF-8 when valid (one leading BOM removed), else Latin-1, one character per byte."""
        try:
            text = data.decode("utf-8")
        except UnicodeDecodeError:
            return data.decode("latin-1")
        return text[1:] if text.startswith("\ufeff") else text

    def inflate(record, method, crc, packed):
        """A member's bytes from its record in the archive, or None when they cannot be read."""
        try:
            name, extra = struct.unpack("<HH", record[26:30])
            data = record[30 + name + extra:30 + name + extra + int(packed)]
            data = {0: bytes, 8: lambda x: zlib.decompress(x, -15), 12: bz2.decompress}[method](data)
            return data if zlib.crc32(data) == crc and record[:4] == b"PK\x03\x04" else None
        except Exception:
            return None

    def lines_of(text):
        """Lines that are not blank, one at a time; they end at LF or CRLF."""
        start = 0
        while start <= len(text):
            end = text.find("\n", start)
            end = len(text) if end < 0 else end
            line = text[start:end].removesuffix("\r")
            if line.strip():
                yield line
            start = end + 1

    quoted = {sep: re.compile(rf'"((?:[^"]|"")*+)(?:"([^{sep}]*)|$)|([^{sep}]*)', re.S) for sep in ";,"}

    def fields_of(line, sep):
        """The fields of one line; a quote left open ends with its line."""
        if '"' not in line:
            return line.split(sep)
        fields, at = [], 0
        while True:
            m = quoted[sep].match(line, at)
            fields.append(m[3] if m[1] is None else m[1].replace('""', '"') + (m[2] or ""))
            at = m.end() + 1
            if at > len(line):
                return fields

    def split(text):
        """(header, rows as (line_no, fields)) or None when the text holds no table."""
        lines = lines_of(text)
        first = next(lines, "")
        sep = next((s for s in ";," if len(fields_of(first, s)) > 1), None)
        if sep is None:
            return None
        header = fields_of(first, sep)

        def rows():
            for no, line in enumerate(lines, start=2):
                fields = fields_of(line, sep)
                if len(fields) <= len(header):
                    yield no, [f or None for f in fields] + [None] * (len(header) - len(fields))

        return header, rows()

    def frame(rows, columns):
        return pd.DataFrame(rows, columns=columns)

    member_columns = ["blob_id", "path", "opened", "member_no", "member_name", "method", "crc", "packed", "record"]

    def members_of(batch):
        return zip(*(batch[name] for name in member_columns))

    def decode_batches(batches):
        for batch in batches:
            for blob_id, _, _, _, name, method, crc, packed, record in members_of(batch):
                data = None if record is None else inflate(record, method, crc, packed)
                if data is not None:
                    yield frame([(blob_id, name, decode(data))], ["blob_id", "member_name", "text"])

    scan_cols = [f.name for f in SCAN_SCHEMA.fields]

    def scan_batches(batches):
        out, chars = [], 0
        for batch in batches:
            for blob_id, path, opened, number, name, method, crc, packed, record in members_of(batch):
                if name is None:
                    out.append((blob_id, path, None, None, "archive", PARSED if opened else UNREADABLE_ARCHIVE, None, None, None))
                    continue
                key = (blob_id, path, int(number), name)
                data = None if record is None else inflate(record, method, crc, packed)
                table = None if data is None else split(decode(data))
                if table is None:
                    status = SKIPPED_MEMBER if record is None else UNREADABLE_MEMBER if data is None else NO_TABLE
                    out.append((*key, "member", status, None, None, None))
                    continue
                header, rows = table
                out.append((*key, "member", PARSED, 1, header, None))
                for no, fields in rows:
                    out.append((*key, "line", None, no, None, fields))
                    chars += sum(len(f) for f in fields if f)
                    if len(out) >= BATCH_ROWS or chars >= BATCH_CHARS:
                        yield frame(out, scan_cols)
                        out, chars = [], 0
        if out:
            yield frame(out, scan_cols)

    def header_batches(batches):
        """Separator and header of each loose file, from its first line."""
        for batch in batches:
            tables = [split(text) for text in batch["header"]]
            seps = [None if table is None else ";" if len(fields_of(text.rstrip("\r"), ";")) > 1 else ","
                    for table, text in zip(tables, batch["header"])]
            yield frame({"file": batch["file"], "utf8": batch["utf8"], "sep": seps,
                         "header": [table and table[0] for table in tables]}, ["file", "utf8", "sep", "header"])

    def field_batches(batches):
        """Fields of lines that are no longer than their header."""
        for batch in batches:
            fields = [fields_of(text, sep) for text, sep in zip(batch["text"], batch["sep"])]
            fits = [len(row) <= width for row, width in zip(fields, batch["width"])]
            padded = [[f or None for f in row] + [None] * (width - len(row)) for row, width in zip(fields, batch["width"])]
            yield frame({"file": batch["file"], "line_no": batch["line_no"], "fields": padded}, ["file", "line_no", "fields"])[fits]

    return decode_batches, scan_batches, header_batches, field_batches


def decode_members(blobs: DataFrame) -> DataFrame:
    """One row per CSV or TXT member of every archive that opens: its decoded text."""
    return archive_members(blobs).mapInPandas(_task_functions()[0], DECODED_SCHEMA)


def scan_archives(blobs: DataFrame) -> DataFrame:
    """Archive status rows, member rows (status and header) and data rows (fields) of all archives.

    Members are told apart by their place in the archive, so two with the same name stay two.
    Stored, deflated and bzip2 members are read; encrypted ones and other methods are unreadable.
    """
    return archive_members(blobs).mapInPandas(_task_functions()[1], SCAN_SCHEMA)


def delimited_rows(scan: DataFrame) -> DataFrame:
    """Data rows of table members with their member's header, in the delimited-scan layout."""
    headers = (scan.filter((F.col("kind") == "member") & (F.col("status") == PARSED))
               .select(*MEMBER_KEYS, "header"))
    lines = scan.filter(F.col("kind") == "line").select(*MEMBER_KEYS, "line_no", "fields")
    return lines.join(headers, MEMBER_KEYS, "inner").select(
        "blob_id", "member_name", "line_no", "header", "fields")


def _below(path: Column, folder: str) -> Column:
    """A file's path relative to the folder."""
    return F.regexp_replace(path, r"^.*?" + re.escape(folder.rstrip("/").split(":", 1)[-1].lstrip("/")) + "/", "")


def archive_rows(files: DataFrame, folder: str) -> DataFrame:
    """Files of the binary file source, batch or stream, as (blob_id, path, content, modified_at) rows.

    ``path`` is relative to the folder, so the year and quarter directories read as in the archive
    listing. The id is a 64-bit hash of the path.
    """
    return files.select(F.xxhash64(F.col("path")).alias("blob_id"), _below(F.col("path"), folder).alias("path"),
                        "content", F.col("modificationTime").alias("modified_at"))


def read_archive_folder(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Archives under a folder tree as rows.

    Selecting only path columns first (for example to skip held archives with an anti-join) keeps the
    content from being read at all.
    """
    return archive_rows(spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                        .option("pathGlobFilter", pattern).load(folder), folder)


def scan_loose_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loose .csv/.txt ledger files under a folder, scanned like archives of one member each.

    Files are read line by line and large ones split among tasks.
    """
    _, _, header_batches, field_batches = _task_functions()
    named = has_table_extension(F.col("file"))
    lines = stored(raw_lines(spark, folder).filter(named), "loose-lines")
    texts = stored(lines.groupBy("file").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"), first_line().alias("header")).select(
        "file", "utf8", F.regexp_replace(F.coalesce(decoded(F.col("header"), F.col("utf8")), F.lit("")), f"^{BYTE_ORDER_MARK}", "").alias("header")
    ).mapInPandas(header_batches, "file string, utf8 boolean, sep string, header array<string>"), "loose-files")

    filled = number_lines(lines).filter(F.col("line_no") > 1)
    rows = filled.join(texts.filter(F.col("sep").isNotNull()), "file").select(
        "file", "line_no", F.rtrim(decoded(F.col("value"), F.col("utf8")), F.lit("\r")).alias("text"), "sep", F.size("header").alias("width")
    ).mapInPandas(field_batches, "file string, line_no int, fields array<string>")
    members = texts.select("file", F.lit("member").alias("kind"), F.when(F.col("sep").isNull(), NO_TABLE).otherwise(PARSED).alias("status"),
                           F.when(F.col("sep").isNotNull(), 1).alias("line_no"), "header")
    scan = members.unionByName(rows.withColumn("kind", F.lit("line")), allowMissingColumns=True)
    return scan.select(F.xxhash64("file").alias("blob_id"), _below(F.col("file"), folder).alias("path"), F.lit(0).alias("member_no"),
                       F.element_at(F.split("file", "/"), -1).alias("member_name"), "kind", "status", "line_no", "header", "fields")
