"""Streaming jobs: running totals kept up to date while rows arrive.

Each job reads its extract folder as a file stream, applies the same conversion as the
batch load, and keeps a complete aggregate in a checkpointed state store. Groups are
bounded (tenant by day or month, hospital by day), so complete output stays small,
and no watermark is set: rows that arrive late still count in their own group.
A run processes everything available and stops; a rerun with the same checkpoint
resumes where it stopped without counting a row twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.parse import upper_trim
from carelake.operators.conform import conform
from carelake.operators.warehouse import session_conf
from carelake.session import RECOMMENDED_CONF, new_work_dir
from carelake.sources.extract import CSV_OPTIONS, extract_path
from carelake.plans.inputs import CLAIM_LINES_SQL, ENCOUNTERS_SQL
from carelake.spec import TableSpec
from carelake.tables import get_spec

SUM_MONEY = T.DecimalType(28, 4)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def extract_stream(spark: SparkSession, folder: str, spec: TableSpec | str, pattern: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Files of an extract arriving in ``folder`` (those matching ``pattern``), as a stream
    conformed to ``spec`` (a spec or a table name). They are CSV if the pattern ends so,
    else Parquet, and are taken oldest first."""
    spec = get_spec(spec) if isinstance(spec, str) else spec
    fmt, options = "parquet", {"pathGlobFilter": pattern}
    if pattern.lower().endswith((".csv", ".csv.gz")):
        fmt, options = "csv", options | CSV_OPTIONS
    schema = spark.read.format(fmt).options(**options).load(folder).schema
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform(reader.load(folder), spec)


def landed_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The stream of the extract ``<name>.parquet`` in ``source_dir``, one file or a folder of them."""
    path = extract_path(source_dir, name)
    if any(posixpath.basename(file) == f"{name}.parquet" for file in spark.read.parquet(path).inputFiles()):
        return extract_stream(spark, source_dir, name, pattern=f"{name}.parquet")
    return extract_stream(spark, path, name)


def utc_month(ts) -> "F.Column":
    """First day of the UTC month of a timestamp, whatever the session time zone."""
    return F.trunc(F.to_date(F.to_utc_timestamp(ts, F.current_timezone())), "month")


def utc_date(ts) -> "F.Column":
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def run_complete(aggregate: DataFrame, work_dir: str) -> DataFrame:
    """Run a streaming aggregate over all available input; return its final result.

    Each micro-batch's complete result replaces the previous one in ``work_dir``;
    progress and state live in ``work_dir``'s checkpoint.
    """
    result = f"{work_dir}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    # Every re-sent row's hash stays in the state, so it is kept on disk instead of the heap.
    with session_conf(aggregate.sparkSession, STATE_STORE, RECOMMENDED_CONF[STATE_STORE]):
        query = (
            aggregate.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{work_dir}/checkpoint")
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
    spark = aggregate.sparkSession
    return spark.read.parquet(result)


def paid_by_client_day_aggregate(lines: DataFrame) -> DataFrame:
    """Paid totals per client and paid day over distinct rows (by row hash)."""
    return (
        lines.dropDuplicates(["hash_bytes_sha"])
        .groupBy("client_id", "paid_date")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("paid_amount").cast(SUM_MONEY).alias("paid_amount"))
    )


def stream_paid_by_client_day(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Paid totals per client and paid day, kept as claim lines stream in."""
    work = work_dir or new_work_dir(spark, "stream_paid_by_client_day")
    lines = landed_extract(spark, source_dir, "fact_medical_claims")
    return run_complete(paid_by_client_day_aggregate(lines), work).select(
        "client_id", "paid_date", "lines", "paid_amount"
    )


def late_claims_aggregate(lines: DataFrame, late_after_days: int = 180) -> DataFrame:
    arrived = utc_date(F.col("target_created_date"))
    delay = F.datediff(arrived, F.col("service_from_date"))
    return (
        lines.where(F.col("target_created_date").isNotNull() & F.col("service_from_date").isNotNull())
        .groupBy("client_id", utc_month(F.col("target_created_date")).alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(delay > late_after_days).alias("late_lines"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def stream_late_claims_monitor(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Lines arriving more than 180 days after service, per client and arrival month."""
    work = work_dir or new_work_dir(spark, "stream_late_claims_monitor")
    lines = landed_extract(spark, source_dir, "fact_medical_claims")
    return run_complete(late_claims_aggregate(lines), work).select(
        "client_id", "arrival_month", "lines", "late_lines", "max_delay_days"
    )


def admissions_aggregate(encounters: DataFrame) -> DataFrame:
    return (
        encounters.where(F.col("admission_date").isNotNull())
        .groupBy(upper_trim(F.col("hospital_name")).alias("hospital"), "admission_date")
        .agg(
            F.count(F.lit(1)).alias("admissions"),
            F.count_if(upper_trim(F.col("hospitalization_type_code")) == "IP").alias("inpatient"),
        )
    )


def stream_admissions_per_hospital_day(spark: SparkSession, source_dir: str,
                                       work_dir: str | None = None) -> DataFrame:
    """Admissions and inpatient admissions per hospital and day, from the encounter stream."""
    work = work_dir or new_work_dir(spark, "stream_admissions_per_hospital_day")
    enc = landed_extract(spark, source_dir, "encounter_details")
    return run_complete(admissions_aggregate(enc), work).select(
        "hospital", "admission_date", "admissions", "inpatient"
    )


def load_new_files(spark: SparkSession, spec: TableSpec, folder: str, location: str, checkpoint: str,
                   pattern: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Append to the table at ``location`` only the extract files in ``folder`` not loaded before.

    Rows are conformed to ``spec`` and written by Spark's file sink, whose log and the
    stream's checkpoint together commit each file exactly once: every run loads the
    new arrivals and stops, and a run that fails midway is redone without doubling
    rows. The table at ``location`` must be written only by this stream; readers see
    exactly the committed files.
    """
    rows = extract_stream(spark, folder, spec, pattern=pattern, files_per_batch=files_per_batch)
    writer = rows.writeStream.format("parquet").option("path", location).option("checkpointLocation", checkpoint)
    if spec.partition_by:
        writer = writer.partitionBy(spec.partition_by)
    writer.trigger(availableNow=True).start().awaitTermination()
    # The declared schema keeps a text tenant key text when partition values look numeric.
    return spark.read.schema(spec.schema).parquet(location).select(*spec.targets)


# Reference SQL (DuckDB, over the raw extracts registered as views by table name): the
# final results once every row has arrived.

STREAM_PAID_BY_CLIENT_DAY_SQL = f"""
SELECT client_id, paid_date, count(*) AS lines, CAST(sum(paid_amount) AS DECIMAL(28,4)) AS paid_amount
FROM (SELECT DISTINCT ON (hash_bytes_sha) * FROM ({CLAIM_LINES_SQL})) GROUP BY ALL
"""

STREAM_LATE_CLAIMS_MONITOR_SQL = f"""
SELECT client_id, CAST(date_trunc('month', timezone('UTC', target_created_date)) AS DATE) AS arrival_month,
       count(*) AS lines,
       count(*) FILTER (WHERE CAST(timezone('UTC', target_created_date) AS DATE) - service_from_date > 180) AS late_lines,
       CAST(max(CAST(timezone('UTC', target_created_date) AS DATE) - service_from_date) AS INTEGER) AS max_delay_days
FROM ({CLAIM_LINES_SQL}) WHERE target_created_date IS NOT NULL AND service_from_date IS NOT NULL GROUP BY ALL
"""

STREAM_ADMISSIONS_PER_HOSPITAL_DAY_SQL = f"""
SELECT upper(trim(hospital_name)) AS hospital, admission_date, count(*) AS admissions,
       count(*) FILTER (WHERE upper(trim(hospitalization_type_code)) = 'IP') AS inpatient
FROM ({ENCOUNTERS_SQL}) WHERE admission_date IS NOT NULL GROUP BY ALL
"""
