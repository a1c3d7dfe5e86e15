"""Readers for inputs landed in their delivery formats rather than as tables.

* Monthly filing archives: one zip per file month holding a zip that holds a
  CSV (ISO-8859-1, with a header); the first member is used at each level.
  A zip cannot be split, so each archive is one task; a month whose archive
  cannot be read is reported with its error and skipped, the others load.
* The register archive: a zip holding the tab-separated register text; its
  lines keep their position as ``line_no`` so that "later line wins" rules
  work after any shuffle.
* Code lists: CSV files with a header; the row position in the file is kept.
* Price payloads: a JSON array (oil, gas) or an object with an
  ``observations`` array (exchange rates); each element keeps its position.

Archives are opened inside executor tasks; the readers
emit the same columns as the landed tables, so the rest of the library does
not depend on the delivery format.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Filing CSV header names and the landed column each one becomes.
FILING_CSV_COLUMNS = {
    "OperatorBAID": "operator_baid",
    "FromToIDIdentifier": "from_to_id_identifier",
    "ProductionMonth": "production_month",
    "ProductID": "product_id",
    "ActivityID": "activity_id",
    "Volume": "volume",
}
# A row is either a filing line or, with ``lines`` set, the report on its archive.
_ARCHIVE_SCHEMA = pa.schema(
    [(c, pa.string()) for c in ("archive", "file_month", *FILING_CSV_COLUMNS.values())] + [("lines", pa.int64()), ("error", pa.string())]
)
_ARCHIVE_ROWS = ", ".join(f"{f.name} {'bigint' if f.name == 'lines' else 'string'}" for f in _ARCHIVE_SCHEMA)
_LINES_AT_ONCE = 50_000


def _open_inner(content: bytes | None) -> zipfile.ZipFile:
    """The zip inside an archive, after its first member was read once to the end, which finds any damage."""
    if content is None:
        raise ValueError("no content")
    with zipfile.ZipFile(io.BytesIO(content)) as outer:
        inner = zipfile.ZipFile(io.BytesIO(outer.read(outer.namelist()[0])))
    with inner.open(inner.namelist()[0]) as member:
        while member.read(1 << 20):
            pass
    return inner


def _filing_lines(inner: zipfile.ZipFile) -> Iterator[list[list[str | None]]]:
    """Used fields of the CSV's lines, some lines at a time; empty and missing fields are null."""
    csv.field_size_limit(sys.maxsize)
    with inner.open(inner.namelist()[0]) as member:
        rows = csv.reader(io.TextIOWrapper(member, encoding="ISO-8859-1", newline=""))
        header = next(rows, [])
        places = [header.index(name) if name in header else sys.maxsize for name in FILING_CSV_COLUMNS]
        fields = ([(row[i] or None) if i < len(row) else None for i in places] for row in rows if row)
        while lines := list(itertools.islice(fields, _LINES_AT_ONCE)):
            yield lines


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(values: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*values), _ARCHIVE_SCHEMA)], schema=_ARCHIVE_SCHEMA)

    for batch in batches:
        for archive, month, content in zip(batch["archive"].to_pylist(), batch["file_month"].to_pylist(), batch["content"]):
            count, error = 0, None
            try:
                inner = _open_inner(content.as_py())
            except Exception as exc:  # damage shows as many kinds of error; all are reported, none is fatal
                error = f"{type(exc).__name__}: {exc}"
            else:
                for lines in _filing_lines(inner):
                    count += len(lines)
                    yield rows([(archive, month, *line, None, None) for line in lines])
            yield rows([(archive, month, *[None] * len(FILING_CSV_COLUMNS), count, error)])


def archive_rows(archives: DataFrame) -> DataFrame:
    """Filing lines of ``archive, file_month, content`` rows and a report row per archive; see :func:`split_archive_rows`."""
    archives = archives.select(F.col("archive").cast("string"), "file_month", "content")
    return archives.repartition("archive").mapInArrow(_read_archives, _ARCHIVE_ROWS)


def split_archive_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines, status)``: lines have the landed filing columns; status has the line count and error of each archive."""
    lines = rows.where("lines IS NULL").select("file_month", *FILING_CSV_COLUMNS.values(), F.lit(None).cast("timestamp_ntz").alias("received_at"))
    return lines, rows.where("lines IS NOT NULL").select("archive", "file_month", "lines", "error")


def find_filing_archives(spark: SparkSession, folder: str, months: list[str]) -> DataFrame:
    """``archive, file_month, content`` of the archives in ``folder`` named after one of ``months``; others aren't opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*{" + ",".join(months) + "}*").load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    return files.select(F.col("path").alias("archive"), F.regexp_extract(name, "|".join(months), 0).alias("file_month"), "content")


def _register_lines(batches):
    for batch in batches:
        for content in batch["content"]:
            with zipfile.ZipFile(io.BytesIO(content)) as z:
                raw = z.read(z.namelist()[0])
            lines = raw.split(b"\n")
            if lines and lines[-1] == b"":
                lines = lines[:-1]
            yield pd.DataFrame({"line_no": range(len(lines)), "line": [ln.rstrip(b"\r") for ln in lines]})


def read_register_archive(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` (raw bytes) of the register text inside a zip, in file order."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(_register_lines, "line_no long, line binary")


def read_code_list_csv(spark: SparkSession, path: str, code_col: str, name_col: str, code: str, name: str) -> DataFrame:
    """A code list CSV as ``row_no, <code>, <name>``, ``row_no`` following file order.

    The id from ``monotonically_increasing_id`` grows with the partition index
    and the position inside it, and a single file's partitions are its byte
    ranges in order, so it orders the rows as in the file.
    """
    df = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    return df.select(
        F.monotonically_increasing_id().alias("row_no"), F.col(code_col).alias(code), F.col(name_col).alias(name)
    )


def read_price_payload(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A landed JSON payload as ``feed, seq, item_json`` rows, ``seq`` the 1-based element position.

    Exchange-rate payloads keep their elements under ``observations``.
    """
    text = spark.read.option("wholetext", True).text(path)
    body = F.get_json_object("value", "$.observations") if feed == "fx" else F.col("value")
    elements = F.from_json(body, T.ArrayType(T.StringType()))
    return text.select(F.posexplode(elements).alias("pos", "item_json")).select(
        F.lit(feed).alias("feed"), (F.col("pos") + 1).cast("int").alias("seq"), "item_json"
    )
