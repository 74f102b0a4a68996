"""Streaming jobs: results equal the batch answer, and a restart resumes without
counting a row twice."""

import os
import shutil

from pyspark.sql import functions as F

from carelake.plans.inputs import claim_lines
from carelake.streaming.jobs import (
    admissions_aggregate,
    extract_stream,
    late_claims_aggregate,
    load_new_files,
    paid_by_client_day_aggregate,
    run_complete,
    stream_admissions_per_hospital_day,
    stream_late_claims_monitor,
    stream_paid_by_client_day,
)
from carelake.tables import get_spec


def _split_extract(spark, source, target, parts):
    """Write the extract as ``parts`` files, numbered in arrival order."""
    df = spark.read.parquet(source).withColumn("_part", F.floor(F.monotonically_increasing_id() % parts))
    os.makedirs(target, exist_ok=True)
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{target}/_stage{i}")
    return [f"{target}/_stage{i}" for i in range(parts)]


def _land(staged, folder, i):
    files = [f for f in os.listdir(staged[i]) if f.endswith(".parquet")]
    shutil.copyfile(f"{staged[i]}/{files[0]}", f"{folder}/part-{i}.parquet")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_paid_by_client_day_restarts_without_double_counting(spark, sf001, scratch):
    staged = _split_extract(spark, f"{sf001}/fact_medical_claims.parquet", f"{scratch}/stage", 3)
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    _land(staged, folder, 0)
    work = f"{scratch}/work"
    first = run_complete(paid_by_client_day_aggregate(extract_stream(spark, folder, "fact_medical_claims")), work)
    assert first.count() > 0
    _land(staged, folder, 1)
    _land(staged, folder, 2)
    final = run_complete(paid_by_client_day_aggregate(extract_stream(spark, folder, "fact_medical_claims")), work)
    batch = paid_by_client_day_aggregate(claim_lines(spark, sf001))
    assert _sorted(final.select(*batch.columns)) == _sorted(batch)


def test_stream_jobs_equal_batch(spark, sf001):
    lines = claim_lines(spark, sf001)
    got = stream_paid_by_client_day(spark, sf001)
    assert _sorted(got) == _sorted(paid_by_client_day_aggregate(lines).select(*got.columns))
    got = stream_late_claims_monitor(spark, sf001)
    assert _sorted(got) == _sorted(late_claims_aggregate(lines).select(*got.columns))
    enc = spark.read.parquet(f"{sf001}/encounter_details.parquet")
    from carelake.operators.conform import conform
    got = stream_admissions_per_hospital_day(spark, sf001)
    assert _sorted(got) == _sorted(admissions_aggregate(conform(enc, get_spec("encounter_details"))).select(*got.columns))


def test_resends_counted_once(spark, sf001):
    got = stream_paid_by_client_day(spark, sf001).agg(F.sum("lines")).first()[0]
    distinct = spark.read.parquet(f"{sf001}/fact_medical_claims.parquet").select("HashBytesSHA").distinct().count()
    assert got == distinct


def test_load_new_files_loads_each_file_once(spark, sf001, scratch):
    staged = _split_extract(spark, f"{sf001}/provider.parquet", f"{scratch}/pstage", 2)
    folder = f"{scratch}/plane"
    os.makedirs(folder)
    _land(staged, folder, 0)
    spec = get_spec("provider")
    kw = dict(location=f"{scratch}/provider_table", checkpoint=f"{scratch}/provider_ckpt")
    first = load_new_files(spark, spec, folder, **kw).count()
    again = load_new_files(spark, spec, folder, **kw).count()
    assert first == again > 0
    _land(staged, folder, 1)
    total = load_new_files(spark, spec, folder, **kw)
    assert total.count() == spark.read.parquet(f"{sf001}/provider.parquet").count()
    assert total.columns == spec.targets
