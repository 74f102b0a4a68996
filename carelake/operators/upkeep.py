"""Upkeep of warehouse tables: merge small files, apply corrections, hand over a tenant's rows.

All of these write new folders first and then point the tenants' partitions to them, so
readers see every row exactly once, and a run that stops can simply be started again.
"""

from __future__ import annotations

import math
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.warehouse import Warehouse, session_conf
from carelake.session import file_sizes
from carelake.spec import TableSpec


def tenant_files(warehouse: Warehouse, spec: TableSpec) -> dict[str, list[int]]:
    """Sizes of the data files in each tenant's partition, by tenant as Spark names its folder."""
    shown = warehouse.spark.sql(f"SHOW PARTITIONS {warehouse.qualified(spec.name)}").collect()
    tenants = [unquote(row["partition"].partition("=")[2]) for row in shown]
    return {t: file_sizes(warehouse.spark, warehouse.tenant_location(spec, warehouse.partition_clause(spec, t)))
            for t in tenants}


def compact(warehouse: Warehouse, spec: TableSpec, target_bytes: int = 128 << 20) -> DataFrame:
    """Merge the small files of a table, tenant by tenant; returns files before and after for each.

    A partition smaller than ``target_bytes`` becomes one file, a larger one as many as its
    size needs; partitions that already have no more are left alone.
    """
    spark, part = warehouse.spark, spec.partition_by
    kind = spec.column(part).dtype.simpleString()
    before = tenant_files(warehouse, spec)
    needed = {t: max(1, math.ceil(sum(sizes) / target_bytes)) for t, sizes in before.items()}
    crowded = [(None if t == "__HIVE_DEFAULT_PARTITION__" else t, n) for t, n in needed.items() if len(before[t]) > n]
    if crowded:
        wanted = spark.createDataFrame(crowded, "_tenant string, _files int").withColumn("_tenant", F.col("_tenant").cast(kind))
        rows = warehouse.read(spec)
        file = F.pmod(F.xxhash64(*spec.targets), F.col("_files")).alias("_file")
        merged = rows.join(F.broadcast(wanted), rows[part].eqNullSafe(wanted["_tenant"])).select(*spec.targets, file)
        # Files of a few tenants are written side by side: sorting a task's rows by tenant first
        # would hold a whole file's rows in memory, uncompressed.
        with session_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", "100"):
            warehouse.switch_tenants(merged.repartition(sum(n for _, n in crowded), part, "_file").drop("_file"), spec)
    after = tenant_files(warehouse, spec)
    files = spark.createDataFrame(
        [(None if t == "__HIVE_DEFAULT_PARTITION__" else t, len(before[t]), len(after[t])) for t in before],
        "tenant string, files_before bigint, files_after bigint")
    counts = warehouse.partition_counts(spec)
    return counts.join(files, counts[part].cast("string").eqNullSafe(files["tenant"])).drop("tenant")


def apply_corrections(current: Warehouse, history: Warehouse, spec: TableSpec, delivery: DataFrame,
                      key: list[str], newest_first: list[str], row_hash: str) -> None:
    """Bring a delivery of corrected rows into a table of current versions and one of replaced ones.

    Rows with equal ``row_hash`` are copies and count once. Of the versions that agree in
    ``key``, NULLs included, the greatest by ``newest_first`` is current and all others are
    history, in whatever order they arrive. Only the tenants of the delivery are rewritten.
    The history is switched first: a run that stops in between loses no version, and applying
    the delivery again settles which table each belongs to.
    """
    for warehouse in (current, history):
        warehouse.create_database()
        warehouse.create_table(spec)
    part = spec.partition_by
    tenants = delivery.select(F.col(part).alias("_tenant")).distinct()
    known = current.read(spec).unionByName(history.read(spec))
    touched = known.join(tenants, known[part].eqNullSafe(tenants["_tenant"]), "left_semi")
    newest = Window.partitionBy(*key).orderBy(*[F.col(c).desc_nulls_last() for c in newest_first])
    versions = (
        touched.unionByName(delivery.select(*spec.targets)).dropDuplicates([row_hash])
        .withColumn("_version", F.row_number().over(newest)).checkpoint()
    )
    history.switch_tenants(versions.where("_version > 1"), spec)
    current.switch_tenants(versions.where("_version = 1"), spec)


def as_extract(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """A table's rows as an extract: declared headers over text that the load job reads back unchanged."""
    def text(name: str, dtype: T.DataType) -> Column:
        if isinstance(dtype, T.BinaryType):
            return F.concat(F.lit("0x"), F.hex(name))
        if isinstance(dtype, T.TimestampType):
            return F.concat(F.date_format(F.to_utc_timestamp(name, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("Z"))
        return F.col(name).cast("string")

    return rows.select(*[text(c.target, c.dtype).alias(c.source) for c in spec.columns])


def count_differences(a: DataFrame, b: DataFrame) -> int:
    """Rows that one table has more often than the other, both ways."""
    counted = reduce(DataFrame.unionByName, [
        df.select(F.xxhash64(*df.columns).alias("x"), F.sha2(F.to_json(F.struct(*[
            F.col(c).cast("string").alias(c) if kind == "timestamp" else F.col(c) for c, kind in df.dtypes])), 256).alias("y"),
            F.lit(sign).alias("n")) for df, sign in ((a, 1), (b, -1))])
    return counted.groupBy("x", "y").agg(F.abs(F.sum("n")).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
