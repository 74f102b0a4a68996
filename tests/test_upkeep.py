"""Merging files, applying corrections and exporting a tenant, on small made-up tables."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from carelake.operators.upkeep import apply_corrections, as_extract, compact, count_differences, tenant_files
from carelake.operators.warehouse import Warehouse, load_table
from carelake.tables import get_spec

REFERRALS, STATUS = get_spec("referrals"), get_spec("data_lake_load_incremental_status")


def filled(spark, spec, rows):
    """Rows of a table that name only some of its columns."""
    given = spark.createDataFrame(rows)
    return given.select(*[(F.col(c.target) if c.target in given.columns else F.lit(None)).cast(c.dtype).alias(c.target)
                          for c in spec.columns])


def test_compaction_merges_only_crowded_partitions(spark, scratch):
    wh = Warehouse(spark, "compact_test", f"{scratch}/warehouse")
    wh.create_database()
    wh.create_table(REFERRALS)
    for i in range(4):
        wh.append(filled(spark, REFERRALS, [{"client_id": c, "npi": f"{i}"} for c in (7, None)]), REFERRALS)
    wh.append(filled(spark, REFERRALS, [{"client_id": 8, "npi": "8"}] * 2).coalesce(1), REFERRALS, rebalance=False)
    before = sorted(r["npi"] for r in wh.read(REFERRALS).collect())
    alone = wh.tenant_location(REFERRALS, wh.partition_clause(REFERRALS, "8"))
    files = {r["client_id"]: tuple(r)[1:] for r in compact(wh, REFERRALS).collect()}
    assert files == {7: (4, 4, 1), None: (4, 4, 1), 8: (2, 1, 1)}
    assert wh.tenant_location(REFERRALS, wh.partition_clause(REFERRALS, "8")) == alone
    assert sorted(r["npi"] for r in wh.read(REFERRALS).collect()) == before
    again = {r["client_id"]: tuple(r)[1:] for r in compact(wh, REFERRALS).collect()}
    assert again == {7: (4, 1, 1), None: (4, 1, 1), 8: (2, 1, 1)}
    # A partition larger than the target keeps as many files as its size needs.
    wh.append(filled(spark, REFERRALS, [{"client_id": 7, "npi": str(i)} for i in range(400)]).repartition(9), REFERRALS, rebalance=False)
    size = sum(tenant_files(wh, REFERRALS)["7"])
    compact(wh, REFERRALS, target_bytes=size // 3 + 1)
    assert 1 < len(tenant_files(wh, REFERRALS)["7"]) <= 3


def test_compaction_does_not_sort_whole_files(spark, scratch, monkeypatch):
    wh = Warehouse(spark, "compact_unsorted", f"{scratch}/warehouse")
    wh.create_database()
    wh.create_table(REFERRALS)
    for _ in range(2):
        wh.append(filled(spark, REFERRALS, [{"client_id": c, "npi": "1"} for c in range(20)]), REFERRALS)
    plans, switch = [], Warehouse.switch_tenants

    def explained(self, df, spec):
        table = self.qualified(spec.name)
        df.select(*spark.table(table).columns).createOrReplaceTempView("merged_rows")
        plans.append(spark.sql(f"EXPLAIN INSERT INTO {table} SELECT * FROM merged_rows").first()[0])
        switch(self, df, spec)

    monkeypatch.setattr(Warehouse, "switch_tenants", explained)
    assert {tuple(r) for r in compact(wh, REFERRALS).collect()} == {(c, 2, 2, 1) for c in range(20)}
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]


def test_compaction_of_text_tenants(spark, scratch):
    wh = Warehouse(spark, "compact_text", f"{scratch}/warehouse")
    wh.create_database()
    wh.create_table(STATUS)
    for _ in range(2):
        wh.append(filled(spark, STATUS, [{"client_id": c} for c in (" 101", "a/b'c", "007")]), STATUS)
    assert {tuple(r) for r in compact(wh, STATUS).collect()} == {(c, 2, 2, 1) for c in (" 101", "a/b'c", "007")}


@pytest.mark.parametrize("stopped", [False, True])
def test_corrections_settle_in_any_order(spark, scratch, monkeypatch, stopped):
    versions = [{"client_id": c, "claim_key": k, "id": i, "hash_bytes_sha": f"{c}{k}{i}"} for c, k, i in
                ((7, 1, 1), (7, 1, 2), (7, 1, 3), (7, 2, 4), (None, 1, 5), (None, 1, 6), (8, 1, 7))]
    spec = get_spec("fact_medical_claims")
    how = (["client_id", "claim_key", "line_number"], ["target_created_date", "id"], "hash_bytes_sha")
    for number, order in enumerate(itertools.islice(itertools.permutations(range(3)), 0, None, 4)):
        current, history = (Warehouse(spark, f"{n}_{stopped}_{number}", f"{scratch}/{n}_{number}") for n in ("current", "history"))
        for delivery in order:
            rows = filled(spark, spec, [v for v in versions if v["id"] % 3 == delivery] * 2)
            if stopped:  # after the history was switched, before the current table is
                with monkeypatch.context() as patch:
                    switch = Warehouse.switch_tenants
                    patch.setattr(Warehouse, "switch_tenants", lambda self, *a: switch(self, *a) if "history" in self.database else 1 / 0)
                    with pytest.raises(ZeroDivisionError):
                        apply_corrections(current, history, spec, rows, *how)
            apply_corrections(current, history, spec, rows, *how)
        assert sorted(r["id"] for r in current.read(spec).collect()) == [3, 4, 6, 7]
        assert sorted(r["id"] for r in history.read(spec).collect()) == [1, 2, 5]


def test_exported_rows_load_back(spark, scratch):
    rows = filled(spark, REFERRALS, [
        {"client_id": 7, "npi": " 007 ", "reason_for_referral": 'say "hi",\nthen\r\n\ngo', "health_token_id": bytearray(b"\x00\xff"),
         "created_date": dt.datetime(2021, 3, 4, 5, 6, 7, 123456), "referral_date": dt.date(2020, 2, 29)},
        {"client_id": 7, "npi": "Ärztin", "reason_for_referral": "\\", "health_token_id": None, "created_date": None, "referral_date": None},
    ] * 2)
    target = Warehouse(spark, "export_test", f"{scratch}/warehouse")
    for name, exported in (("some", rows), ("none", rows.where("false"))):
        as_extract(exported, REFERRALS).write.options(
            header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{scratch}/{name}.csv")
        loaded = load_table(spark, REFERRALS, f"{scratch}/{name}.csv", target, mode="append")
        assert count_differences(rows, loaded) == 0
    assert count_differences(rows, rows.limit(1)) == 3
