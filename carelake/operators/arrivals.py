"""Load the files that arrive in a landing folder into a warehouse table, each exactly once.

A run takes three steps, and each can be repeated without harm:

1. The new files' rows are converted and written to a folder of their own.
2. The ledger notes these files together with that folder, in one record. From then on the
   files count as loaded.
3. The written files move into the table's tenant partitions, and the ledger notes the end.

A run that stops before the second step leaves nothing behind but an unused folder, and the
next run loads the same files anew. One that stops after it is completed by the next run,
which moves whatever files are still waiting. The table is an ordinary catalog table:
other loads may append to it or replace its tenants in between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from carelake.operators.conform import conform
from carelake.operators.warehouse import Warehouse
from carelake.session import list_folder, move_file
from carelake.sources.extract import read_extract
from carelake.spec import TableSpec

_STAGED, _FINISHED = "batch string, file string", "batch string"


class FileLedger:
    """Which files of a landing folder were taken into which batch, and which batches are in the table."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse, self.spec, self.spark = warehouse, spec, warehouse.spark
        self.root = f"{warehouse.location}/_arrivals/{spec.name}"

    def _records(self, kind: str, schema: str) -> DataFrame:
        path = f"{self.root}/{kind}"
        if not list_folder(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).json(path)

    def _note(self, kind: str, schema: str, rows: list[tuple]) -> None:
        """Add rows to the ledger: Spark shows a written file whole or not at all."""
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(f"{self.root}/{kind}")

    def new_files(self, folder: str, pattern: str) -> list[str]:
        """Files in ``folder`` that no batch holds yet; listed without reading them."""
        landed = self.spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
        loaded = self._records("staged", _STAGED)
        rows = landed.select("path").join(loaded, landed["path"] == loaded["file"], "left_anti").collect()
        return sorted(row["path"] for row in rows)

    def stage(self, rows: DataFrame, files: list[str]) -> None:
        """Write the rows of new files as a batch, then note the files."""
        batch = uuid.uuid4().hex[:12]
        part = self.spec.partition_by
        out = rows.hint("rebalance", part) if part else rows.hint("rebalance")
        writer = out.write.format(self.warehouse.fmt).mode("errorifexists")
        (writer.partitionBy(part) if part else writer).save(f"{self.root}/rows/{batch}")
        self._note("staged", _STAGED, [(batch, file) for file in files])

    def publish(self) -> None:
        """Move the files of all noted batches into the table."""
        staged, finished = self._records("staged", _STAGED), self._records("finished", _FINISHED)
        waiting = staged.select("batch").distinct().join(finished, "batch", "left_anti").collect()
        for row in waiting:
            written = f"{self.root}/rows/{row['batch']}"
            if self.spec.partition_by:
                for partition, folder in self.warehouse.tenant_folders(self.spec, written).items():
                    self._move(folder, self.warehouse.tenant_location(self.spec, partition))
            else:
                self._move(written, self.warehouse.table_location(self.spec.name))
            self._note("finished", _FINISHED, [(row["batch"],)])

    def _move(self, source: str, target: str) -> None:
        for file in list_folder(self.spark, source):
            move_file(self.spark, file, target)


def append_new_files(warehouse: Warehouse, spec: TableSpec, folder: str, pattern: str = "*.csv",
                     fmt: str | None = None) -> DataFrame:
    """Append the rows of files that arrived in ``folder`` since the last run; returns the table.

    Files are told apart by their path, so a file must be complete when it appears and must
    not change later. Run one load of a table at a time. While a batch's files move, readers
    may see a part of it. The file format follows ``pattern`` unless given.
    """
    warehouse.create_database()
    warehouse.create_table(spec)
    ledger = FileLedger(warehouse, spec)
    ledger.publish()
    files = ledger.new_files(folder, pattern)
    if files:
        fmt = fmt or ("csv" if pattern.lower().endswith((".csv", ".csv.gz")) else "parquet")
        ledger.stage(conform(read_extract(warehouse.spark, files, fmt), spec), files)
        ledger.publish()
    return warehouse.read(spec)
