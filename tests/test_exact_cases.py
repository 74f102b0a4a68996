"""Long chains, open stays, reversed dates and other cases that the extracts hold rarely or never."""

import pathlib

import pytest
from pyspark.sql import functions as F

from carelake.operators.components import connected_components
from carelake.operators.warehouse import Warehouse, erase_rows, load_table
from carelake.plans import loads, network
from carelake.spec import mapping_spec
from carelake.streaming import jobs as streaming
from carelake.tables import get_spec


def stays(spark, *rows):
    return spark.createDataFrame(
        [(1, 1, *row) for row in rows],
        "client_id int, health_record_key bigint, hospitalization_id bigint, admission_date string, discharge_date string",
    ).withColumns({c: F.to_date(c) for c in ("admission_date", "discharge_date")})


def write_extract(spark, folder, name, *rows, fmt="parquet"):
    """An extract with made-up text values, given by target column."""
    targets = sorted(set().union(*rows))
    schema = ", ".join(f"`{get_spec(name).column(t).source}` string" for t in targets)
    frame = spark.createDataFrame([tuple(r.get(t) for t in targets) for r in rows], schema)
    frame.write.mode("append").option("header", True).format(fmt).save(f"{folder}/{name}.{fmt}")


def data_files(folder):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet") if p.is_file()}


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(chain.union(spark.createDataFrame([(5000, 4000)], "src bigint, dst bigint")))
    assert {(r.component, r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 1001), (4000, 2)}


def test_pagerank_refuses_settings_that_never_settle(spark):
    edges = spark.createDataFrame([(1, 2, 1.0)], "src bigint, dst bigint, weight double")
    with pytest.raises(ValueError):
        network.pagerank(edges, damping=1.0)


def test_no_round_of_pagerank_sends_the_graph_through_the_driver(spark):
    norm = spark.createDataFrame([(1, 2, 1.0), (3, 2, 1.0)], "src bigint, dst bigint, p double")
    ranks = spark.createDataFrame([(1, True, 0.3), (2, False, 0.3), (3, True, 0.4)], "node bigint, has_out boolean, score double")
    after = network.next_ranks(norm, ranks, 0.1, 0.5)
    assert {r["node"]: round(r["score"], 9) for r in after.collect()} == {1: 0.1, 2: 0.45, 3: 0.1}
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()


def test_a_table_is_never_loaded_from_its_own_folder(spark, scratch, sf001):
    spec = get_spec("dim_dx_group")
    warehouse = Warehouse(spark, "own_folder", f"{scratch}/wh")
    load_table(spark, spec, f"{sf001}/dim_dx_group.parquet", warehouse)
    for source in (f"{scratch}/wh/dim_dx_group", f"file://{scratch}/wh/dim_dx_group/"):
        with pytest.raises(ValueError, match="own folder"):
            load_table(spark, spec, source, warehouse)
    with pytest.raises(ValueError):
        loads.load_all(spark, scratch, f"file:{scratch}")


def test_a_microsecond_makes_rows_differ(spark):
    rows = lambda text: spark.createDataFrame([(1, text)], "client_id int, at string").withColumn("at", F.to_timestamp("at"))
    result = loads.reconcile(rows("2024-01-01 00:00:00.000001"), rows("2024-01-01 00:00:00.000002")).first()
    assert result.missing_rows == 1


def test_streams_read_an_extract_of_several_files(spark, scratch, sf001):
    whole = spark.read.parquet(f"{sf001}/encounter_details.parquet")
    whole.repartition(3).write.parquet(f"{scratch}/encounter_details.parquet")
    before = spark.conf.get(streaming.STATE_STORE, None)
    run = lambda folder: sorted(map(str, streaming.stream_admissions_per_hospital_day(spark, folder).collect()))
    assert run(scratch) == run(sf001)
    assert spark.conf.get(streaming.STATE_STORE, None) == before


def test_an_unpaired_header_is_named():
    with pytest.raises(ValueError, match="'Extra'"):
        mapping_spec("t", ["A", "Extra"], [("a", "string")])


def test_erasure_leaves_no_staged_copy(spark, scratch):
    row = {"npi": "1"}
    write_extract(spark, scratch, "referrals", row, row | {"client_id": "7", "npi": "2"})
    spec, warehouse = get_spec("referrals"), Warehouse(spark, "erase_null", f"{scratch}/wh")
    load_table(spark, spec, f"{scratch}/referrals.parquet", warehouse)
    erase_rows(warehouse, spec, spark.createDataFrame([("1",)], "npi string"), "npi")
    assert [r.npi for r in warehouse.read(spec).collect()] == ["2"]
    assert not data_files(f"{scratch}/wh/_staging")


def test_load_all_takes_any_known_extract_in_csv_or_parquet(spark, scratch):
    write_extract(spark, f"{scratch}/in", "referrals", {"client_id": "7", "npi": "007"}, fmt="csv")
    write_extract(spark, f"{scratch}/in", "dim_dx_group", {get_spec("dim_dx_group").targets[0]: "1"})
    for _ in range(2):
        loaded = loads.load_all(spark, f"{scratch}/in", f"{scratch}/wh", database="any_known", names=None)
        assert {(r.table_name, r.rows_in_table) for r in loaded.collect()} == {("referrals", 1), ("dim_dx_group", 1)}
    assert spark.table("any_known.referrals").first().npi == "007"
    with pytest.raises(ValueError, match="episodes"):
        loads.load_all(spark, f"{scratch}/in", f"{scratch}/wh2", names=("episodes",))


def test_new_csv_files_are_loaded_once(spark, scratch):
    write_extract(spark, scratch, "referrals", {"client_id": "7", "npi": "007"}, fmt="csv")
    where = (f"{scratch}/referrals.csv", f"{scratch}/out", f"{scratch}/progress")
    for _ in range(2):
        rows = streaming.load_new_files(spark, get_spec("referrals"), *where, pattern="*.csv").collect()
        assert [(r.client_id, r.npi) for r in rows] == [(7, "007")]


def test_quarantine_stands_beside_the_loaded_tables(spark, scratch, odd):
    warehouse = Warehouse(spark, "quarantine_test", f"{scratch}/wh")
    assert loads.quarantine_failed_conversions(spark, odd, warehouse).count() > 0
    assert data_files(f"{scratch}/wh/quarantine")
    for name in loads.HASHED_EXTRACTS:
        assert warehouse.read(get_spec(name)).count() == spark.read.parquet(f"{odd}/{name}.parquet").count()
