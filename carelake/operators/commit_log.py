"""A per-run commit log for multi-table loads.

Each table is written into its own attempt folder; only after the write has finished
is a one-row marker appended to the log for the table. A Spark append becomes visible
only when its job commits, so a marker is either whole or absent. A restarted run
reads the log, skips committed tables and writes unfinished ones into fresh attempt
folders, so no table is ever seen half written or twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

MARKER_SCHEMA = "table string, location string, rows_in_extract bigint"


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path = f"{self.root}/_commits"
        # An empty append creates the log folder, so reading it never fails.
        spark.createDataFrame([], MARKER_SCHEMA).write.mode("append").json(self.path)

    def new_attempt(self, table: str) -> str:
        return f"{self.root}/{table}/attempt={uuid.uuid4().hex[:12]}"

    def committed_tables(self) -> dict[str, dict]:
        """Committed attempts by table; a table committed twice keeps its first attempt."""
        rows = self.spark.read.schema(MARKER_SCHEMA).json(self.path).collect()
        out: dict[str, dict] = {}
        for r in sorted(rows, key=lambda r: r["location"]):
            out.setdefault(r["table"], r.asDict())
        return out

    def committed(self, table: str) -> dict | None:
        return self.committed_tables().get(table)

    def commit(self, table: str, location: str, rows_in_extract: int) -> None:
        marker = self.spark.range(1).select(
            F.lit(table).alias("table"), F.lit(location).alias("location"),
            F.lit(rows_in_extract).cast("bigint").alias("rows_in_extract"),
        )
        marker.coalesce(1).write.mode("append").json(self.path)
