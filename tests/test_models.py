"""Predictive jobs: held-out quality and the shape of their output."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from carelake.plans import models


def _auc(df, label, score):
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="l", metricName="areaUnderROC")
    return ev.evaluate(df.select(F.col(label).cast("double").alias("l"), F.col(score).alias("s")))


def test_denial_model_scores_every_decided_and_pending_line(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = models.claim_denial_model(spark, folder)
    assert scored.where("split = 'test'").count() > 0 and scored.where("split = 'train'").count() > 0
    assert scored.where((F.col("denial_probability") < 0) | (F.col("denial_probability") > 1)).count() == 0
    from carelake.plans.inputs import claim_lines, current_lines
    decided = current_lines(claim_lines(spark, folder)).where(
        F.upper(F.trim("claim_status")).isin("PAID", "DENIED")).count()
    assert scored.where("denied is not null and split != 'pending'").count() == decided
    pending = current_lines(claim_lines(spark, folder)).where(F.upper(F.trim("claim_status")) == "PENDING").count()
    assert pending > 0
    assert scored.where("denied is null and split = 'pending' and denial_probability is not null").count() == pending


def test_denial_model_learns_planted_rule(spark, scratch):
    # Made-up claim lines for the test: procedure 99999 and provider 42 are denied,
    # everything else paid, with a few rows that carry odd or missing values.
    import random
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        proc = rnd.choice(["99213", "99214", "99999", "80053"])
        provider = rnd.choice([42, 7, 8, 9, 10])
        denied = proc == "99999" or provider == 42
        year = rnd.choice([2022, 2023, 2024])
        rows.append((i, 5000 + i, "1", "DENIED" if denied else rnd.choice(["PAID", "Paid "]),
                     rnd.choice(["Professional", "Outpatient", None]), proc, provider, str(100 + i % 7),
                     f"{year}-0{1 + i % 9}-1{i % 10}", rnd.choice(["12.50", "$3", "", None]),
                     f"{year}-10-01 00:00:00.000", f"0x{i:040X}"))
    schema = ("ID long, ClaimKey long, LineNumber string, ClaimStatus string, ClaimType string, "
              "ProcedureCode string, RenderingProviderID long, ClientID string, ServiceFromDate string, "
              "BillAmount string, TargetCreatedDate string, HashBytesSHA string")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/fact_medical_claims.parquet")
    scored = models.claim_denial_model(spark, scratch)
    assert _auc(scored.where("split = 'test'"), "denied", "denial_probability") > 0.95


def test_readmission_model_scores_every_discharge(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = models.readmission_risk_model(spark, folder)
    features = models.readmission_features(spark, folder)
    assert scored.count() == features.count()
    assert scored.select("hospitalization_id").distinct().count() == scored.count()
    assert scored.where("split = 'test'").count() > 0
    assert scored.where((F.col("readmission_probability") < 0) | (F.col("readmission_probability") > 1)).count() == 0


def test_cost_segments_ordered_by_cost(spark, data_root):
    seg = models.member_cost_segments(spark, f"{data_root}/sf0.01")
    assert seg.select("client_id", "health_record_key").distinct().count() == seg.count()
    costs = [r[1] for r in seg.groupBy("segment").agg(F.avg(F.col("medical_paid") + F.col("pharmacy_paid")))
             .orderBy("segment").collect()]
    assert costs == sorted(costs) and len(costs) == 4


def test_fuzzy_matching_links_typo_across_tenants(spark, scratch):
    # Made-up member rows for the test: one person in two tenants with a typo and a move.
    header = "healthrecordkey,firstname,lastname,dob,clientID,streetaddress1,UPDATED_DATE,HashBytesSHA,HealthTokenID\n"
    rows = ("1,Maria,Gonzalez,1950-02-03,101,1 Elm St,2024-01-01 00:00:00,0x01,0x0A\n"
            "2,Maria,Gonzales,1950-02-03,102,9 Oak Ave,2024-01-01 00:00:00,0x02,0x0B\n"
            "3,Mario,Lopez,1950-02-03,103,1 Elm St,2024-01-01 00:00:00,0x03,0x0C\n"
            "4,Maria,Gonzalez,1950-02-03,101,1 Elm St,2024-01-01 00:00:00,0x04,0x0D\n")
    import os
    os.makedirs(f"{scratch}/src")
    spark.read.option("header", True).csv(spark.sparkContext.parallelize([header + rows]).flatMap(
        lambda t: t.splitlines())).write.parquet(f"{scratch}/src/beneficiary_details.parquet")
    got = {(r[0], r[1], r[2], r[3]) for r in models.fuzzy_member_matching(spark, f"{scratch}/src").collect()}
    assert got == {(101, 1, 102, 2), (101, 4, 102, 2)}


def test_readmission_model_learns_planted_rule(spark, scratch):
    # Made-up inpatient stays for the test: members discharged to "HOME HEALTH" come
    # back within two weeks, others a year later; a few rows carry odd or missing values.
    import random
    rnd = random.Random(5)
    rows, stay_id = [], 1
    for member in range(1, 601):
        risky = member % 2 == 0
        day = 1 + rnd.randrange(500)
        for _ in range(4):
            start = __import__("datetime").date(2021, 1, 1) + __import__("datetime").timedelta(days=day)
            end = start + __import__("datetime").timedelta(days=3)
            rows.append((stay_id, member, "IP", "GENERAL", start.isoformat(), end.isoformat(),
                         "HOME HEALTH" if risky else rnd.choice(["HOME", "SNF", None]), "101",
                         rnd.choice(["1000.00", "N/A", None])))
            stay_id += 1
            day += (10 if risky else 365)
    schema = ("HOSPITALIZATION_ID long, HEALTHRECORDKEY long, HOSPITALIZATION_TYPE_CODE string, HOSPITALNAME string, "
              "ADMISSION_DATE string, DISCHARGE_DATE string, DISCHARGE_DISPOSITION string, ClientID string, "
              "TOTAL_CHARGES string")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/encounter_details.parquet")
    spark.createDataFrame([], "ClaimKey long, ClientID string, HealthRecordKey long, PaidAmount string, "
                              "ServiceFromDate string, TargetCreatedDate string, ID long, LineNumber string"
                          ).write.parquet(f"{scratch}/fact_medical_claims.parquet")
    spark.createDataFrame([], "healthrecordkey long, clientID string, dob string, sex string, UPDATED_DATE string, "
                              "TargetCreatedDate string, HashBytesSHA string"
                          ).write.parquet(f"{scratch}/beneficiary_details.parquet")
    scored = models.readmission_risk_model(spark, scratch, cutoff="2021-10-01")
    test = scored.where("split = 'test'")
    assert test.where("readmitted").count() > 0 and test.where("NOT readmitted").count() > 0
    # A risky member's last stay has no readmission yet looks like the others, so a
    # perfect use of the planted signal scores about 0.9 here.
    assert _auc(test, "readmitted", "readmission_probability") > 0.85
