"""Load jobs and load-quality checks on the test extracts."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from carelake.operators.conform import conform
from carelake.operators.warehouse import Warehouse, load_table
from carelake.plans import loads
from carelake.sources.extract import read_extract
from carelake.tables import EXTRACTS, get_spec


def _count(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").count()


@pytest.mark.parametrize("name", EXTRACTS)
def test_each_load_keeps_every_row(spark, odd, name):
    table = loads.load_extract(spark, odd, name)
    spec = get_spec(name)
    assert table.columns == spec.targets
    assert table.schema == spec.schema
    assert table.count() == _count(spark, odd, name)
    expected = conform(read_extract(spark, f"{odd}/{name}.parquet"), spec)
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0


def test_many_conversions_run_as_compiled_code(spark, scratch, monkeypatch):
    name, limits = "spark.sql.codegen.hugeMethodLimit", []
    save, before = DataFrameWriter.saveAsTable, spark.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", lambda self, *a, **k: (limits.append(spark.conf.get(name)), save(self, *a, **k)))
    spark.createDataFrame([("7", "1")], "ClientID string, NPI string").write.parquet(f"{scratch}/referrals.parquet")
    assert loads.load_extract(spark, scratch, "referrals").count() == 1
    assert limits == ["8000"]  # bytes from which the JVM no longer compiles a method
    assert spark.conf.get(name) == before


def test_load_all_restarts_without_losing_or_doubling(spark, sf001, scratch):
    root = f"{scratch}/warehouse"
    seen = []

    def stop_after_three(name):
        seen.append(name)
        if len(seen) == 3:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        loads.load_all(spark, sf001, root, after_commit=stop_after_three)
    resumed = []
    out = loads.load_all(spark, sf001, root, after_commit=resumed.append)
    assert resumed == [n for n in EXTRACTS if n not in seen]
    rows = {r["table_name"]: r for r in out.collect()}
    assert set(rows) == set(EXTRACTS)
    for name in EXTRACTS:
        assert rows[name]["rows_in_table"] == rows[name]["rows_in_extract"] == _count(spark, sf001, name)
    assert rows["dim_dx_group"]["partitions"] == 0
    again = {r["table_name"]: r["rows_in_table"] for r in loads.load_all(spark, sf001, root).collect()}
    assert again == {n: rows[n]["rows_in_table"] for n in EXTRACTS}


def test_reload_of_tenants_is_repeatable(spark, sf001, scratch):
    spec = get_spec("provider")
    wh = Warehouse(spark, "reload_test", f"{scratch}/wh")
    path = f"{sf001}/provider.parquet"
    once = load_table(spark, spec, path, wh, mode="replace_tenants").count()
    twice = load_table(spark, spec, path, wh, mode="replace_tenants").count()
    assert once == twice == _count(spark, sf001, "provider")


def test_erase_members_removes_only_listed_tokens(spark, odd):
    out = {r["table_name"]: r for r in loads.erase_members(spark, odd).collect()}
    assert set(out) == set(loads.MEMBER_EXTRACTS)
    for name, r in out.items():
        raw = spark.read.parquet(f"{odd}/{name}.parquet")
        token = [c for c in raw.columns if c.lower() == "healthtokenid"][0]
        listed = raw.where(F.lower(F.substring(F.trim(token), -1, 1)) == "0").count()
        assert r["rows_before"] == raw.count()
        assert r["rows_removed"] == listed
        assert r["rows_after"] == r["rows_before"] - r["rows_removed"]


def test_reconcile_finds_differences(spark, sf001):
    spec = get_spec("fact_medical_claims")
    extract = conform(read_extract(spark, f"{sf001}/fact_medical_claims.parquet"), spec)
    table = extract.where(F.col("id") % 100 != 7).unionByName(extract.where(F.col("id") == 12))
    rows = {r["client_id"]: r for r in loads.reconcile(extract, table).collect()}
    dropped = extract.where(F.col("id") % 100 == 7).groupBy("client_id").count().collect()
    for r in dropped:
        assert rows[r["client_id"]]["missing_rows"] == r["count"]
    assert sum(r["extra_rows"] for r in rows.values()) == extract.where(F.col("id") == 12).count()
    clean = loads.reconcile_extract_to_table(spark, sf001).collect()
    assert all(r["missing_rows"] == 0 and r["extra_rows"] == 0 and r["extract_rows"] == r["table_rows"]
               for r in clean)


def test_quarantine_lists_unconvertible_values(spark, odd):
    q = loads.quarantine_failed_conversions(spark, odd)
    assert q.count() == q.select("table_name", "row_hash", "target_column").distinct().count()
    paid = q.where("table_name = 'fact_medical_claims' AND target_column = 'paid_amount'").collect()
    raw = spark.read.parquet(f"{odd}/fact_medical_claims.parquet")
    bad = raw.where(F.trim("PaidAmount").rlike(r"^\$|^N/A$")).select("HashBytesSHA").distinct().count()
    assert len(paid) == bad > 0
    assert all(r["target_type"] == "decimal(18,4)" for r in paid)
    assert q.where("target_type = 'string'").count() == 0


def test_profile_counts(spark, odd):
    prof = {(r["table_name"], r["target_column"]): r for r in loads.load_profile(spark, odd).collect()}
    unit = prof[("fact_medical_claims", "unit")]
    assert not unit["header_present"] and unit["nulls"] == unit["rows"] and unit["failed"] == 0
    assert all(r["failed"] <= r["nulls"] <= r["rows"] for r in prof.values())
    assert len(prof) == sum(len(get_spec(n).columns) for n in EXTRACTS)


def test_schema_drift(spark, odd):
    rows = {tuple(r) for r in loads.schema_drift_report(spark, odd).collect()}
    assert ("fact_medical_claims", "Unit", "missing") in rows
    assert ("fact_medical_claims", "SourceSystemName", "extra") in rows


def test_partition_row_counts_sum_to_extract(spark, odd):
    counts = loads.partition_row_counts(spark, odd)
    totals = {r["table_name"]: r["s"] for r in counts.groupBy("table_name").agg(F.sum("rows").alias("s")).collect()}
    for name in loads.PARTITIONED_EXTRACTS:
        assert totals[name] == _count(spark, odd, name)


def test_positional_mapping_equals_episode_load(spark, odd):
    mapped = loads.apply_positional_mapping(spark, odd)
    loaded = loads.load_episodes(spark, odd)
    assert mapped.columns == loaded.columns
    assert mapped.exceptAll(loaded).count() == 0 and loaded.exceptAll(mapped).count() == 0
