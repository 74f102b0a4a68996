"""Predictive jobs: denial and readmission risk, cost segments and cross-tenant matching.

Models are Spark ML pipelines trained on past data and applied to all rows. Features
are built with DataFrame expressions; categorical codes are hashed into a fixed-width
vector, so no vocabulary is gathered on the driver however many codes there are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.parse import case_folded, upper_trim
from carelake.plans.encounters import encounters, inpatient_stays, with_readmission
from carelake.plans.inputs import claim_lines, conformed, current_lines, latest_versions
from carelake.plans.pharmacy import pharmacy_rows

MEMBER = ["client_id", "health_record_key"]
CUTOFF = "2024-01-01"


def _log1p(c) -> "F.Column":
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def _classifier(categorical: list[str], numeric: list[str]) -> Pipeline:
    hashed = FeatureHasher(inputCols=categorical, outputCol="codes", numFeatures=1 << 16,
                           categoricalCols=categorical)
    assembled = VectorAssembler(inputCols=["codes", *numeric], outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[hashed, assembled, model])


def _probability(col: str = "probability") -> "F.Column":
    return vector_to_array(F.col(col))[1]


def denial_features(lines: DataFrame) -> DataFrame:
    """Paid, denied and pending claim lines with the features known when a line is submitted.

    ``label`` is 1 for denied, 0 for paid and NULL for pending lines.
    """
    status = upper_trim(F.col("claim_status"))
    decided = lines.where(status.isin("PAID", "DENIED", "PENDING"))
    diags = sum(F.col(f"diag{i}").isNotNull().cast("int") for i in range(1, 5))
    return decided.select(
        "client_id", "claim_key", "line_number", "service_from_date",
        F.when(status != "PENDING", (status == "DENIED").cast("double")).alias("label"),
        F.coalesce(F.lower(F.trim("claim_type")), F.lit("?")).alias("claim_type"),
        F.coalesce(F.trim("procedure_code"), F.lit("?")).alias("procedure"),
        F.coalesce(F.trim("revenue_code"), F.lit("?")).alias("revenue"),
        F.coalesce(F.regexp_replace(upper_trim(F.col("diag1")), r"\.", ""), F.lit("?")).alias("diagnosis"),
        F.coalesce(F.col("rendering_provider_id").cast("string"), F.lit("?")).alias("provider"),
        F.coalesce(F.col("client_id").cast("string"), F.lit("?")).alias("tenant"),
        F.coalesce(F.trim("participating_flag"), F.lit("?")).alias("participating"),
        _log1p(F.col("bill_amount")).alias("log_billed"),
        diags.cast("double").alias("diagnoses"),
    )


def claim_denial_model(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Train on decided lines served before ``cutoff``; score every line with its denial
    probability. ``split`` tells training lines from later, held-out ones and from those
    still pending, whose ``denied`` is NULL."""
    data = denial_features(current_lines(claim_lines(spark, source_dir)))
    data = data.withColumn("split", F.when(F.col("label").isNull(), "pending").when(F.col("service_from_date") < F.lit(cutoff).cast("date"), "train")
                           .otherwise("test"))
    pipeline = _classifier(
        ["claim_type", "procedure", "revenue", "diagnosis", "provider", "tenant", "participating"],
        ["log_billed", "diagnoses"],
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "client_id", "claim_key", "line_number", "split",
        F.col("label").cast("boolean").alias("denied"),
        _probability().alias("denial_probability"),
    )


def readmission_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inpatient discharges with readmission labels and features known at discharge."""
    stays = with_readmission(inpatient_stays(encounters(spark, source_dir)))
    day = F.datediff("admission_date", F.lit("1970-01-01"))
    prior_year = Window.partitionBy(*MEMBER).orderBy(day).rangeBetween(-365, -1)
    per_day = stays.groupBy(*MEMBER, "admission_date").agg(F.count(F.lit(1)).alias("n"))
    prior = per_day.select(*MEMBER, "admission_date",
                           F.coalesce(F.sum("n").over(prior_year), F.lit(0)).alias("prior_stays"))
    stays = stays.join(prior, [*MEMBER, "admission_date"], "left")
    members = latest_versions(conformed(spark, source_dir, "beneficiary_details")).select(*MEMBER, "dob", "sex")
    paid = (
        current_lines(claim_lines(spark, source_dir))
        .groupBy(*MEMBER, F.year("service_from_date").alias("paid_year"))
        .agg(F.sum("paid_amount").alias("paid_last_year"))
    )
    s = stays.join(members, MEMBER, "left").join(
        paid, (stays["client_id"] == paid["client_id"]) & (stays["health_record_key"] == paid["health_record_key"])
        & (F.year(stays["admission_date"]) - 1 == paid["paid_year"]), "left",
    ).drop(paid["client_id"]).drop(paid["health_record_key"])
    return s.select(
        "hospitalization_id", *MEMBER, "discharge_date",
        F.col("readmit_id").isNotNull().cast("double").alias("label"),
        F.datediff("discharge_date", "admission_date").cast("double").alias("length_of_stay"),
        F.col("prior_stays").cast("double").alias("prior_stays"),
        F.coalesce(F.floor(F.months_between("admission_date", "dob") / 12), F.lit(-1)).cast("double").alias("age"),
        _log1p(F.col("total_charges")).alias("log_charges"),
        _log1p(F.col("paid_last_year")).alias("log_paid_last_year"),
        F.coalesce(upper_trim(F.col("hospital_name")), F.lit("?")).alias("hospital"),
        F.coalesce(upper_trim(F.col("admission_type")), F.lit("?")).alias("admission_type"),
        F.coalesce(upper_trim(F.col("sex")), F.lit("?")).alias("sex"),
        F.coalesce(upper_trim(F.col("discharge_disposition")), F.lit("?")).alias("disposition"),
    )


def readmission_risk_model(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Train on discharges whose thirty days were over by ``cutoff``; score every inpatient
    discharge with its probability of readmission within thirty days."""
    data = readmission_features(spark, source_dir).withColumn(
        "split", F.when(F.date_add("discharge_date", 30) < F.lit(cutoff).cast("date"), "train").otherwise("test")
    )
    pipeline = _classifier(
        ["hospital", "admission_type", "sex", "disposition"],
        ["length_of_stay", "prior_stays", "age", "log_charges", "log_paid_last_year"],
    )
    model = pipeline.fit(data.where(F.col("split") == "train"))
    return model.transform(data).select(
        "hospitalization_id", *MEMBER, "discharge_date", "split",
        F.col("label").cast("boolean").alias("readmitted"),
        _probability().alias("readmission_probability"),
    )


def member_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per member: medical and pharmacy paid, claims, encounters and inpatient stays."""
    medical = current_lines(claim_lines(spark, source_dir)).where(F.col("health_record_key").isNotNull()).groupBy(
        *MEMBER).agg(F.sum("paid_amount").alias("medical_paid"), F.count_distinct("claim_key").alias("claims"))
    rx = pharmacy_rows(spark, source_dir).where(F.col("health_record_key").isNotNull()).groupBy(*MEMBER).agg(
        F.sum("paid").alias("pharmacy_paid"), F.count(F.lit(1)).alias("fills"))
    enc = encounters(spark, source_dir).groupBy(*MEMBER).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(upper_trim(F.col("hospitalization_type_code")) == "IP").alias("inpatient_stays"),
    )
    return (
        medical.join(rx, MEMBER, "full").join(enc, MEMBER, "full")
        .where(F.col("client_id").isNotNull())
        .fillna(0, subset=["claims", "fills", "encounters", "inpatient_stays"])
        .withColumn("medical_paid", F.coalesce("medical_paid", F.lit(0)).cast("double"))
        .withColumn("pharmacy_paid", F.coalesce("pharmacy_paid", F.lit(0)).cast("double"))
    )


def member_cost_segments(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster members by cost and utilization; segment 0 is the lowest-cost cluster."""
    usage = member_utilization(spark, source_dir)
    numeric = ["medical_paid", "pharmacy_paid", "claims", "fills", "encounters", "inpatient_stays"]
    logged = usage.select("*", *[_log1p(F.col(c)).alias(f"_l_{c}") for c in numeric])
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_l_{c}" for c in numeric], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    clustered = pipeline.fit(logged).transform(logged)
    # Number segments by mean cost; there are only k clusters to order.
    costs = clustered.groupBy("cluster").agg(F.avg(F.col("medical_paid") + F.col("pharmacy_paid")).alias("c"))
    order = sorted(costs.collect(), key=lambda r: (r["c"], r["cluster"]))
    segment = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r["cluster"]), F.lit(i))])
    return clustered.select(
        *MEMBER, segment[F.col("cluster")].cast("int").alias("segment"),
        *[F.col(c) for c in numeric],
    )


def fuzzy_member_matching(spark: SparkSession, source_dir: str, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of current member records in different tenants that probably are one person.

    Candidates share a birth date and the sound of the last or the first name
    (two blocking passes, so one typo cannot hide a pair); a pair matches when the
    folded full names are at least ``min_similarity`` alike by edit distance.
    Addresses are ignored, since people move.
    """
    people = latest_versions(conformed(spark, source_dir, "beneficiary_details").where(
        F.col("health_record_key").isNotNull())).select(
        *MEMBER, "dob",
        case_folded(F.col("first_name")).alias("first"), case_folded(F.col("last_name")).alias("last"),
    ).where(F.col("dob").isNotNull() & F.col("first").isNotNull() & F.col("last").isNotNull()
            & F.col("client_id").isNotNull())
    people = people.withColumn("full", F.concat_ws(" ", "first", "last"))
    blocks = people.select("*", F.explode(F.array(
        F.concat(F.lit("L"), F.soundex("last")), F.concat(F.lit("F"), F.soundex("first")))).alias("block"))
    a, b = blocks.alias("a"), blocks.alias("b")
    pairs = a.join(b, (F.col("a.dob") == F.col("b.dob")) & (F.col("a.block") == F.col("b.block"))
                   & (F.col("a.client_id") < F.col("b.client_id")))
    distance = F.levenshtein("a.full", "b.full")
    longest = F.greatest(F.length("a.full"), F.length("b.full"))
    scored = pairs.select(
        F.col("a.client_id").alias("client_id_a"), F.col("a.health_record_key").alias("health_record_key_a"),
        F.col("b.client_id").alias("client_id_b"), F.col("b.health_record_key").alias("health_record_key_b"),
        F.col("a.dob").alias("dob"), (F.lit(1.0) - distance / longest).alias("name_similarity"),
    )
    # Most candidates are unlike; only the matches are shuffled to drop those found by both passes.
    return scored.where(F.col("name_similarity") >= min_similarity).dropDuplicates(
        ["client_id_a", "health_record_key_a", "client_id_b", "health_record_key_b"])
