"""CSV records that span lines, read in parallel from files of any size.

A line break inside a quoted field does not end a record, so where a record begins depends
on all quotes before it. One pass counts the quotes of every stretch of a file that Spark
reads as a unit. From these counts every task knows whether its stretch begins inside a
quoted field, and puts the records together. Only records that cross from one stretch into
another are gathered by a shuffle.
"""

from __future__ import annotations

import csv
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files with their file and the stretch (first byte) in which they were read."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("stretch"))


def open_stretches(lines: DataFrame) -> dict[str, list[int]] | None:
    """Stretches by file after which a quoted field changes between open and closed.

    None if no line at all breaks a quoted field. A file whose last quoted field never ends
    is an error. The driver receives a number for each stretch, not for each line.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = (
        lines.groupBy("file", "stretch").agg(F.count_if(quotes % 2 == 1).alias("lines"))
        .where("lines > 0").orderBy("file", "stretch").collect()
    )
    changes: dict[str, list[int]] = {}
    for row in broken:
        if row["lines"] % 2:
            changes.setdefault(row["file"], []).append(row["stretch"])
    for file, stretches in changes.items():
        if len(stretches) % 2:
            raise ValueError(f"{file}: a quoted field is never closed")
    return changes if broken else None


def spanning_records(lines: DataFrame, changes: dict[str, list[int]], header: list[str]) -> DataFrame:
    """Records of CSV files, one text each, without their headers and blank lines.

    ``changes`` comes from :func:`open_stretches`. Every file must begin with ``header``.
    """
    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _StretchReader(changes, header)
        for batch in batches:
            yield from reader.read(batch)
        yield from reader.finish()

    read = lines.mapInArrow(join_lines, "file string, stretch bigint, piece int, record string")
    whole = read.where("piece = 0").select("record")
    if not changes:
        return whole
    # A record that goes on in the next stretch: its beginning (piece 2) and what follows (piece 1).
    by_place = Window.partitionBy("file").orderBy("stretch", "piece")
    pieces = (
        read.where(F.col("file").isin(list(changes)) & (F.col("piece") > 0))
        .withColumn("number", F.count_if(F.col("piece") == 2).over(by_place))
    )
    joined = pieces.groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("stretch", "piece", "record"))).alias("parts"))
    return whole.unionByName(joined.select(F.rtrim(F.array_join("parts.record", "\n"), F.lit("\r")).alias("record")))


class _StretchReader:
    """Joins the lines of the stretches that a task reads one after the other."""

    def __init__(self, changes: dict[str, list[int]], header: list[str]):
        self.changes, self.header = changes, header
        self.place: tuple[str, int] | None = None
        self.lines: list[str] | None = None  # lines of a record whose quoted field is still open
        self.piece = 0                  # 1 if that record began in an earlier stretch
        self.header_due = False

    def _begin(self, file: str, stretch: int) -> None:
        self.place = (file, stretch)
        is_open = bisect_left(self.changes.get(file, []), stretch) % 2 == 1
        self.lines, self.piece = ([], 1) if is_open else (None, 0)
        self.header_due = stretch == 0

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Hand over the record that the stretch leaves open."""
        if self.lines:
            yield self._rows([("\n".join(self.lines), self.piece or 2)])
        self.lines = None

    def _rows(self, records: list[tuple[str, int]]) -> pa.RecordBatch:
        file, stretch = self.place
        return pa.record_batch({
            "file": pa.array([file] * len(records), pa.string()), "stretch": pa.array([stretch] * len(records), pa.int64()),
            "piece": pa.array([p for _, p in records], pa.int32()), "record": pa.array([r for r, _ in records], pa.string())})

    def read(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        places = list(zip(batch["file"].to_pylist(), batch["stretch"].to_pylist()))
        start = 0
        while start < len(places):
            end = start + 1
            while end < len(places) and places[end] == places[start]:
                end += 1
            if places[start] != self.place:
                yield from self.finish()
                self._begin(*places[start])
            yield self._rows(self._join(batch["value"].slice(start, end - start)))
            start = end

    def _join(self, values: pa.Array) -> list[tuple[str, int]]:
        records = []
        odd = pc.bit_wise_and(pc.count_substring(values, '"'), 1).to_pylist()
        for line, changes in zip(values.to_pylist(), odd):
            if self.lines is not None:
                self.lines.append(line)
                if changes:
                    # The end of an earlier stretch's record stays a piece and keeps its line end.
                    records.append(("\n".join(self.lines).removesuffix("\r" if not self.piece else ""), self.piece))
                    self.lines, self.piece = None, 0
            elif changes:
                self.lines = [line]
            elif self.header_due:
                self.header_due = False
                found = next(csv.reader([line.removeprefix("\ufeff").removesuffix("\r")]), [])
                if found != self.header:
                    raise ValueError(f"{self.place[0]}: its header differs from that of the other files")
            elif line.strip():
                records.append((line.removesuffix("\r"), 0))
        return records
