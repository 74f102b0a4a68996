"""Warehouse tables: database, typed table, tenant partitions and appends.

Tables are catalog tables over an explicit location, in Parquet unless the caller
names another file format. Each is partitioned by ``client_id`` when its spec says
so. Appends match columns by name, and reads restore the declared column order
(a partitioned catalog table lists its partition column last).
"""

from __future__ import annotations

import posixpath
import re
import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.conform import conform
from carelake.session import list_folder, remove_folder
from carelake.sources.extract import read_extract
from carelake.spec import TableSpec


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A catalog database whose tables live under one root folder."""

    def __init__(self, spark: SparkSession, database: str, location: str, fmt: str = "parquet"):
        if not location:
            raise ValueError("the warehouse needs a location")
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.fmt = fmt

    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def table_location(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create_database(self) -> list[str]:
        """Create the database if absent; return the catalog's databases."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(self.database)} LOCATION {_sql_string(self.location)}"
        )
        return [d.name for d in self.spark.catalog.listDatabases()]

    def create_table(self, spec: TableSpec, location: str | None = None) -> None:
        """Create the table if absent. An existing table must have the spec's schema."""
        loc = location or self.table_location(spec.name)
        partition = f" PARTITIONED BY ({_quote(spec.partition_by)})" if spec.partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(spec.name)} ({spec.ddl_columns()}) "
            f"USING {self.fmt}{partition} LOCATION {_sql_string(loc)}"
        )
        existing = {f.name: f.dataType for f in self.spark.table(self.qualified(spec.name)).schema.fields}
        declared = {f.name: f.dataType for f in spec.schema.fields}
        if existing != declared:
            raise ValueError(f"table {self.qualified(spec.name)} exists with another schema")

    def append(self, df: DataFrame, spec: TableSpec, rebalance: bool = True) -> None:
        """Append every row, keeping existing ones; a second append doubles the rows.

        With ``rebalance`` the rows are redistributed by tenant before writing, so each
        tenant's partition gets few large files; adaptive execution splits a tenant too
        big for one task and merges small ones.
        """
        out = df.select(*spec.targets)
        if rebalance:
            out = out.hint("rebalance", spec.partition_by) if spec.partition_by else out.hint("rebalance")
        writer = out.write.format(self.fmt).mode("append")
        if spec.partition_by:
            writer = writer.partitionBy(spec.partition_by)
        with compiled_conversions(self.spark):
            writer.saveAsTable(self.qualified(spec.name))

    def replace_tenants(self, df: DataFrame, spec: TableSpec, rebalance: bool = True) -> None:
        """Reload the tenants present in ``df``: its rows replace theirs, other tenants stay.

        The rows are first written to a folder of their own. Then the catalog points each
        tenant's partition, the NULL tenant's too, to its new folder, in one step for each
        tenant. A reload that stops at any point so leaves every tenant wholly old or wholly
        new, and the same reload run again completes it. Replaced folders stay on disk, since
        running queries may still read them.
        """
        if not spec.partition_by:
            raise ValueError(f"{spec.name} is not partitioned; a reload needs tenant partitions")
        out = df.select(*spec.targets)
        self.switch_tenants(out.hint("rebalance", spec.partition_by) if rebalance else out, spec)

    def switch_tenants(self, df: DataFrame, spec: TableSpec) -> None:
        """Write rows to a new folder as they are distributed, then point their tenants to it."""
        out = df.select(*spec.targets)
        version = f"{self.location}/_versions/{spec.name}/{uuid.uuid4().hex[:12]}"
        with compiled_conversions(self.spark):
            out.write.format(self.fmt).mode("errorifexists").partitionBy(spec.partition_by).save(version)
        for tenant, folder in self.tenant_folders(spec, version).items():
            self.point_tenant(spec, tenant, folder)
        self.spark.catalog.refreshTable(self.qualified(spec.name))

    def tenant_folders(self, spec: TableSpec, written: str) -> dict[str, str]:
        """Partition clauses and folders of the tenants in a folder written by Spark."""
        folders = {}
        for path in list_folder(self.spark, written):
            column, is_tenant, value = path.rsplit("/", 1)[-1].partition("=")
            if is_tenant:
                folders[self.partition_clause(spec, unquote(value))] = path
        return folders

    def partition_clause(self, spec: TableSpec, value: str) -> str:
        """The SQL clause for a tenant's partition, from the tenant as Spark names its folder."""
        if value == "__HIVE_DEFAULT_PARTITION__":  # Spark's folder name for NULL
            literal = "null"
        else:
            literal = _sql_string(value) if spec.column(spec.partition_by).type_name == "string" else value
        return f"PARTITION ({_quote(spec.partition_by)} = {literal})"

    def point_tenant(self, spec: TableSpec, partition: str, folder: str) -> None:
        """Let a tenant's partition read ``folder`` from now on."""
        table, location = self.qualified(spec.name), _sql_string(folder)
        change = f"{partition} SET" if self._has(table, partition) else f"ADD {partition}"
        self.spark.sql(f"ALTER TABLE {table} {change} LOCATION {location}")

    def _has(self, table: str, partition: str) -> bool:
        return bool(self.spark.sql(f"SHOW PARTITIONS {table} {partition}").head(1))

    def tenant_location(self, spec: TableSpec, partition: str) -> str:
        """The folder that a tenant's partition reads; the partition is created if absent."""
        table = self.qualified(spec.name)
        if not self._has(table, partition):
            self.spark.sql(f"ALTER TABLE {table} ADD {partition}")
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table} {partition}").collect()
        return next(row["data_type"] for row in described if row["col_name"] == "Location")

    def read(self, spec: TableSpec) -> DataFrame:
        """The table with its columns in declared order."""
        self.spark.catalog.refreshTable(self.qualified(spec.name))
        return self.spark.table(self.qualified(spec.name)).select(*spec.targets)

    def partition_counts(self, spec: TableSpec) -> DataFrame:
        """Rows per tenant partition; a NULL tenant is its own partition."""
        if not spec.partition_by:
            raise ValueError(f"{spec.name} is not partitioned")
        return self.read(spec).groupBy(spec.partition_by).agg(F.count(F.lit(1)).alias("rows"))


def _plain_path(path: str) -> str:
    """A path in one form: without a trailing slash, and local ones without ``file:``."""
    return posixpath.normpath(re.sub(r"^file:/+", "/", str(path).strip()))


def check_locations(source: str | None, target: str | None) -> None:
    """Reject a missing source or target location, or a target equal to the source."""
    if not source or not str(source).strip():
        raise ValueError("the source location is missing")
    if not target or not str(target).strip():
        raise ValueError("the target location is missing")
    if _plain_path(source) == _plain_path(target) or _plain_path(target).startswith(_plain_path(source) + "/"):
        raise ValueError("the target location must differ from the source location")


def load_table(spark: SparkSession, spec: TableSpec, source: str, warehouse: Warehouse,
               fmt: str | None = None, cast: bool = True, on_error: str = "null",
               rebalance: bool = True, mode: str = "append") -> DataFrame:
    """Load one extract: read, conform, create database and table if absent, write.

    With ``mode="append"`` (the default) loading the same extract again appends its rows
    again; with ``mode="replace_tenants"`` the tenants in the extract are reloaded and a
    rerun changes nothing. Returns the table as read back.
    """
    if mode not in ("append", "replace_tenants"):
        raise ValueError("mode must be 'append' or 'replace_tenants'")
    check_locations(source, warehouse.location)
    own = _plain_path(warehouse.table_location(spec.name))
    if f"{_plain_path(source)}/".startswith(f"{own}/"):
        raise ValueError(f"{spec.name} cannot be loaded from its own folder")
    df = conform(read_extract(spark, source, fmt), spec, cast=cast, on_error=on_error)
    warehouse.create_database()
    warehouse.create_table(spec)
    if mode == "append":
        warehouse.append(df, spec, rebalance=rebalance)
    else:
        warehouse.replace_tenants(df, spec, rebalance=rebalance)
    return warehouse.read(spec)


def erase_rows(warehouse: Warehouse, spec: TableSpec, keys: DataFrame, column: str) -> None:
    """Delete in place every row whose ``column`` value appears in ``keys``.

    Only tenant partitions holding such rows are rewritten: their remaining rows are
    staged under the warehouse, then swapped in with a dynamic partition overwrite,
    and a partition left with no rows is overwritten with nothing. Other partitions
    and their files are not touched. The staged copy is deleted after the swap, so no
    erased member lives on in it later; a run that fails before keeps it for recovery.
    (Spark cannot overwrite the NULL tenant's partition with nothing, so when that loses
    every row the whole table is rewritten from a staged copy; the other rows are unchanged.)
    """
    spark = warehouse.spark
    part = spec.partition_by
    if part is None:
        raise ValueError(f"{spec.name} is not partitioned; erase needs tenant partitions")
    table = warehouse.qualified(spec.name)
    current = spark.table(table)
    doomed = keys.select(F.col(column).alias("_key")).distinct()
    hit = current.join(doomed, current[column] == doomed["_key"], "left_semi")
    affected = [r[part] for r in hit.select(part).distinct().collect()]
    if not affected:
        return
    in_affected = F.col(part).isin([a for a in affected if a is not None])
    if None in affected:
        in_affected = in_affected | F.col(part).isNull()
    stage = f"{warehouse.location}/_staging/{spec.name}-{uuid.uuid4().hex[:12]}"
    keep = current.where(in_affected).join(doomed, current[column] == doomed["_key"], "left_anti")
    keep.write.mode("errorifexists").partitionBy(part).parquet(stage)
    staged = spark.read.schema(current.schema).parquet(stage)
    remaining = {r[part] for r in staged.select(part).distinct().collect()}
    if None in affected and None not in remaining:
        whole = f"{stage}-all"
        current.join(doomed, current[column] == doomed["_key"], "left_anti").write.partitionBy(part).parquet(whole)
        with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            spark.read.schema(current.schema).parquet(whole).select(*current.columns).write.mode(
                "overwrite").insertInto(table)
        spark.catalog.refreshTable(table)
        remove_folder(spark, stage)
        remove_folder(spark, whole)
        return
    with session_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        staged.select(*current.columns).write.mode("overwrite").insertInto(table)
    others = [c for c in current.columns if c != part]
    emptied = [v for v in affected if v not in remaining]
    if emptied:
        nothing = f"_no_rows_{uuid.uuid4().hex[:12]}"
        spark.createDataFrame([], current.select(*others).schema).createOrReplaceTempView(nothing)
        for value in emptied:
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION ({_quote(part)} = {_sql_literal(value)}) "
                f"SELECT {', '.join(_quote(c) for c in others)} FROM {nothing}"
            )
        spark.catalog.dropTempView(nothing)
    spark.catalog.refreshTable(table)
    remove_folder(spark, stage)


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def compiled_conversions(spark: SparkSession):
    """Write tables of many columns at full speed for the duration of a block.

    Spark puts all conversions of a row into one method. The JVM only interprets methods of
    more than 8,000 bytes, which a few dozen converted columns exceed; from that size on,
    Spark now splits them into smaller methods, which the JVM compiles.
    """
    return session_conf(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def _sql_literal(value) -> str:
    return str(int(value)) if isinstance(value, int) else _sql_string(str(value))
