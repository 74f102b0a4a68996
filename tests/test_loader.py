import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.operators.conform import apply_mapping, conform
from carelake.operators.warehouse import Warehouse, check_locations, load_table
from carelake.sources.extract import HeaderError, read_extract, resolve_headers
from carelake.tables import get_spec

from extract_files import write_csv

REFERRALS = get_spec("referrals")


def load_csv(spark, scratch, text, spec=REFERRALS, name="in.csv", **kw):
    path = write_csv(f"{scratch}/{name}", text)
    return conform(read_extract(spark, path), spec, **kw)


def test_missing_columns_are_typed_nulls(spark, scratch):
    df = load_csv(spark, scratch, "ClientID\n7\n")
    assert df.columns == REFERRALS.targets
    assert df.schema == REFERRALS.schema
    row = df.first().asDict()
    assert row["client_id"] == 7
    assert all(v is None for k, v in row.items() if k != "client_id")


def test_extra_and_reordered_headers(spark, scratch):
    row = load_csv(spark, scratch, "Junk,NPI,ClientID\nx,007,7\n").first()
    assert row["npi"] == "007" and row["client_id"] == 7


def test_case_and_padding_resolve(spark, scratch):
    row = load_csv(spark, scratch, "clientid ,npi\n7,1\n").first()
    assert row["client_id"] == 7 and row["npi"] == "1"


def test_duplicate_header_is_an_error(spark, scratch):
    with pytest.raises(HeaderError):
        load_csv(spark, scratch, "ClientID,NPI,npi\n7,1,2\n")


def test_no_mapped_header_is_an_error(spark, scratch):
    with pytest.raises(ValueError, match="no extract header"):
        load_csv(spark, scratch, "A,B\n1,2\n")


def test_header_only_gives_no_rows(spark, scratch):
    assert load_csv(spark, scratch, "ClientID,NPI\n").count() == 0


def test_empty_against_null_text(spark, scratch):
    rows = load_csv(spark, scratch, 'ClientID,NPI\n7,\n7,""\n7,NULL\n').collect()
    assert [r["npi"] for r in rows] == [None, None, "NULL"]


def test_ragged_rows(spark, scratch):
    rows = load_csv(spark, scratch, "ClientID,NPI\n7\n7,1,x\n").collect()
    assert [r["npi"] for r in rows] == [None, "1"]


def test_null_tenant_kept(spark, scratch):
    rows = load_csv(spark, scratch, "ClientID,NPI\n,1\n").collect()
    assert rows[0]["client_id"] is None and rows[0]["npi"] == "1"


def test_bad_integers_null_or_fail(spark, scratch):
    text = "ClientID\nx\n12.0\n3000000000\n"
    assert [r["client_id"] for r in load_csv(spark, scratch, text).collect()] == [None, None, None]
    with pytest.raises(Exception, match="cannot convert"):
        load_csv(spark, scratch, text, name="fail.csv", on_error="fail").collect()


def test_literal_projection(spark, scratch):
    df = load_csv(spark, scratch, "ClientID\n7\n", cast=False)
    assert df.first()["client_id"] == "7"
    assert dict(df.dtypes)["created_date"] == "timestamp"


def test_offset_and_binary(spark, scratch):
    df = load_csv(spark, scratch, "CREATED_DATE,HealthTokenID\n2021-03-04 10:11:12.123+02:00,0xAB\n")
    row = df.select(F.date_format("created_date", "HH:mm:ss.SSS").alias("t"), "health_token_id").first()
    assert row["t"] == "08:11:12.123"
    assert bytes(row["health_token_id"]) == b"\xab"


def test_datetime_into_date_and_hyphen_header(spark, scratch):
    spec = get_spec("screening")
    df = load_csv(spark, scratch, "Documented_Date,PHQ-9_Value\n2021-03-04 10:11:12.123,9\n", spec=spec)
    row = df.first()
    assert row["documented_date"] == dt.date(2021, 3, 4)
    assert row["phq_9_value"] == "9"


def test_cents_kept(spark, scratch):
    df = load_csv(spark, scratch, "PaidAmount\n12.50\n", spec=get_spec("fact_medical_claims"))
    assert df.first()["paid_amount"] == Decimal("12.5000")


def test_punctuation_free_header_still_maps():
    spec = get_spec("data_lake_load_incremental_status")
    assert resolve_headers(["Client_ID", "OCM_Y_N"], spec)["ocm_yn"] == "OCM_Y_N"
    assert resolve_headers(["OCM_(Y/N)"], spec)["ocm_yn"] == "OCM_(Y/N)"


def test_mixed_column_orders_fail(spark, scratch):
    import os
    os.makedirs(f"{scratch}/mixed")
    write_csv(f"{scratch}/mixed/a.csv", "ClientID,NPI\n7,1\n")
    write_csv(f"{scratch}/mixed/b.csv", "NPI,ClientID\n2,8\n")
    with pytest.raises(Exception):
        conform(read_extract(spark, f"{scratch}/mixed", fmt="csv"), REFERRALS).collect()


def test_positional_mapping(spark, scratch):
    path = write_csv(f"{scratch}/m.csv", "a,b,c\n1,x,2021-01-02\n")
    df = apply_mapping(read_extract(spark, path), ["A", "B", "missing"], [("n", "int"), ("s", "string"),
                                                                            ("d", "date")])
    assert df.dtypes == [("n", "int"), ("s", "string"), ("d", "date")]
    assert tuple(df.first()) == (1, "x", None)
    with pytest.raises(ValueError, match="'d'"):
        apply_mapping(read_extract(spark, path), ["a", "b", "c"], [("n", "int"), ("s", "string"), ("d", "blob")])
    with pytest.raises(ValueError, match="3 source headers but 2"):
        apply_mapping(read_extract(spark, path), ["a", "b", "c"], [("n", "int"), ("s", "string")])


def test_location_checks():
    with pytest.raises(ValueError, match="source location is missing"):
        check_locations("", "/w")
    with pytest.raises(ValueError, match="target location is missing"):
        check_locations("/s", None)
    with pytest.raises(ValueError, match="must differ"):
        check_locations("/data/x/", "/data/x")


def test_load_creates_partitions_and_rerun_appends(spark, scratch):
    path = write_csv(f"{scratch}/r.csv", "ClientID,NPI\n7,1\n8,2\n,3\n")
    wh = Warehouse(spark, "sink_test", f"{scratch}/warehouse")
    first = load_table(spark, REFERRALS, path, wh)
    assert first.count() == 3
    assert first.columns == REFERRALS.targets
    wh.create_database()
    wh.create_table(REFERRALS)  # repeated DDL changes nothing
    again = load_table(spark, REFERRALS, path, wh)
    assert again.count() == 6
    counts = {r["client_id"]: r["rows"] for r in wh.partition_counts(REFERRALS).collect()}
    assert counts == {7: 2, 8: 2, None: 2}
    plan = wh.read(REFERRALS).where("client_id = 7")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(client_id" in plan


def test_existing_table_with_other_schema_rejected(spark, scratch):
    wh = Warehouse(spark, "stale_test", f"{scratch}/warehouse")
    wh.create_database()
    spark.sql(f"CREATE TABLE stale_test.referrals (x int) USING parquet LOCATION '{scratch}/warehouse/referrals'")
    with pytest.raises(ValueError, match="another schema"):
        wh.create_table(REFERRALS)


def test_conform_is_one_projection(spark, sf001):
    df = conform(read_extract(spark, f"{sf001}/fact_medical_claims.parquet"), get_spec("fact_medical_claims"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Project") == 1


def test_pruned_read(spark, sf001):
    df = conform(read_extract(spark, f"{sf001}/fact_medical_claims.parquet"), get_spec("fact_medical_claims"))
    plan = df.select("client_id", "paid_amount")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<PaidAmount:string,ClientID:string>" in plan


def test_erase_rewrites_only_affected_partitions(spark, scratch):
    from carelake.operators.warehouse import erase_rows
    # Made-up referral rows for the test; tenant 8 loses every row, tenant 9 none.
    path = write_csv(f"{scratch}/e.csv",
                     "ClientID,NPI,HealthTokenID\n7,1,0x01\n7,2,0x02\n8,3,0x01\n9,4,0x03\n,5,0x02\n")
    wh = Warehouse(spark, "erase_test", f"{scratch}/warehouse")
    load_table(spark, REFERRALS, path, wh)
    untouched = wh.read(REFERRALS).where("client_id = 9 OR client_id IS NULL").inputFiles()
    tokens = spark.createDataFrame([(bytearray(b"\x01"),)], "health_token_id binary")
    erase_rows(wh, REFERRALS, tokens, "health_token_id")
    rows = sorted((r["client_id"] or 0, r["npi"]) for r in wh.read(REFERRALS).collect())
    assert rows == [(0, "5"), (7, "2"), (9, "4")]
    assert sorted(wh.read(REFERRALS).where("client_id = 9 OR client_id IS NULL").inputFiles()) == sorted(untouched)


def test_erase_empties_null_tenant(spark, scratch):
    from carelake.operators.warehouse import erase_rows
    # Made-up referral rows for the test; the NULL tenant loses its only row.
    path = write_csv(f"{scratch}/n.csv", "ClientID,NPI,HealthTokenID\n7,1,0x01\n7,2,0x02\n,5,0x01\n")
    wh = Warehouse(spark, "erase_null_test", f"{scratch}/warehouse")
    load_table(spark, REFERRALS, path, wh)
    tokens = spark.createDataFrame([(bytearray(b"\x01"),)], "health_token_id binary")
    erase_rows(wh, REFERRALS, tokens, "health_token_id")
    assert [(r["client_id"], r["npi"]) for r in wh.read(REFERRALS).collect()] == [(7, "2")]
