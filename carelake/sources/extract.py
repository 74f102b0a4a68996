"""Landing extracts and their headers.

An extract is a file (or folder of files) with a header row. CSV extracts are read with
every column as text and no type inference, which keeps codes' leading zeros; Parquet
extracts are read as written. Columns are matched to a spec by header.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.csv_records import open_stretches, spanning_records, text_lines
from carelake.spec import TableSpec


#: Every column as text; files whose headers differ in order fail; doubled quotes escape a quote.
CSV_OPTIONS = {"header": True, "inferSchema": False, "enforceSchema": False, "escape": '"'}


def read_csv_extract(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a CSV extract with a header, from one or several files; every column is text.

    Quoted fields may hold line breaks; quotes inside a field are doubled. Spark renames
    headers that repeat; the header line is checked first so that a repeat is an error
    instead of a silently renamed column. One more pass over the files looks for quoted line
    breaks; without any, Spark's own reader does the rest.
    """
    lines = text_lines(spark, path)
    first = lines.limit(1).collect()
    if not first:
        return spark.read.options(**CSV_OPTIONS).csv(path)
    header = next(csv.reader([first[0]["value"].removeprefix("\ufeff").removesuffix("\r")]), [])
    _index(header, fold_header)
    changes = open_stretches(lines)
    if changes is None:
        return spark.read.options(**CSV_OPTIONS).csv(path)
    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    fields = F.from_csv("record", schema, {"escape": CSV_OPTIONS["escape"]})
    return spanning_records(lines, changes, header).select(fields.alias("fields")).select(
        *[F.col(f"fields.c{i}").alias(name) for i, name in enumerate(header)])


def read_extract(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Read an extract; the format follows the file name unless given, as it must be for a list of files."""
    if fmt is None:
        fmt = "csv" if path.rstrip("/").lower().endswith((".csv", ".csv.gz")) else "parquet"
    if fmt == "csv":
        return read_csv_extract(spark, path)
    return spark.read.format(fmt).load(path)


def extract_path(source_dir: str, name: str) -> str:
    """Path of the extract named ``name`` in a folder of Parquet extracts."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def landed_extracts(spark: SparkSession, source_dir: str) -> dict[str, str]:
    """Paths of a folder's extracts by name: ``<name>.parquet``, ``<name>.csv`` or
    ``<name>.csv.gz``, each one file or a folder of files. A name in two forms is an error."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    paths: dict[str, str] = {}
    for file in files:
        path = file.getPath()
        match = re.fullmatch(r"(.+?)\.(parquet|csv|csv\.gz)", path.getName(), re.IGNORECASE)
        if match and match[1] in paths:
            raise ValueError(f"{source_dir} holds the extract {match[1]!r} twice")
        if match:
            paths[match[1]] = path.toString()
    return paths


def fold_header(header: str) -> str:
    """Header as matched: trimmed and case-folded."""
    return header.strip().casefold()


class HeaderError(ValueError):
    """The extract's headers cannot be matched to the spec unambiguously."""


def _index(headers: list[str], key) -> dict[str, str]:
    out: dict[str, str] = {}
    for h in headers:
        k = key(h)
        if k in out:
            raise HeaderError(f"headers {out[k]!r} and {h!r} are the same after trimming and case folding")
        out[k] = h
    return out


def resolve_headers(headers: list[str], spec: TableSpec, alternates: bool = True) -> dict[str, str | None]:
    """Map each target column of ``spec`` to the extract header that feeds it, or None.

    A header matches its declared source header after trimming and case folding; if none
    does, the alternates that the spec declares are tried in their order (unless
    ``alternates`` is off). Two headers equal after trimming and case folding are an error.
    """
    sent = _index(headers, fold_header)
    return {c.target: next(
        (sent[fold_header(name)] for name in (c.source, *(c.alternates if alternates else ())) if fold_header(name) in sent),
        None) for c in spec.columns}


def unused_headers(headers: list[str], spec: TableSpec, alternates: bool = True) -> list[str]:
    used = {h for h in resolve_headers(headers, spec, alternates).values() if h is not None}
    return [h for h in headers if h not in used]
