"""Load jobs: one per extract, all extracts at once, and the loads' quality checks."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.convert import present, value_to_type
from carelake.operators.commit_log import CommitLog
from carelake.operators.conform import apply_mapping, conform
from carelake.operators.warehouse import check_locations, compiled_conversions, erase_rows, load_table, Warehouse
from carelake.plans.inputs import spec_select_sql, sql_conversion
from carelake.session import new_name, new_work_dir
from carelake.sources.extract import (
    extract_path, fold_header, landed_extracts, read_extract, resolve_headers, unused_headers,
)
from carelake.tables import ALL_TABLES, EXTRACTS, get_spec


def fresh_warehouse(spark: SparkSession, label: str, location: str | None = None) -> Warehouse:
    """A new, empty warehouse database under the shared folder (or ``location``)."""
    return Warehouse(spark, new_name(label), location or new_work_dir(spark, label))


def load_extract(spark: SparkSession, source_dir: str, name: str,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Load the extract ``name`` into its typed table; returns the table after the load."""
    wh = warehouse or fresh_warehouse(spark, f"load_{name}")
    return load_table(spark, get_spec(name), extract_path(source_dir, name), wh)


def load_fact_medical_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "fact_medical_claims")


def load_claim_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "claim_diagnosis")


def load_fact_pharmacy_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "fact_pharmacy_claims")


def load_beneficiary_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "beneficiary_details")


def load_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "provider")


def load_encounter_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "encounter_details")


def load_measure_high_bp_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "measure_high_bp_code")


def load_measure_health_tracker_hba1c_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "measure_health_tracker_hba1c_code")


def load_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "episodes")


def load_dim_dx_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "dim_dx_group")


def load_data_lake_load_incremental_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "data_lake_load_incremental_status")


def load_patient_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "patient_account")


def load_encounter_medication(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "encounter_medication")


def load_referrals(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "referrals")


def load_cancer_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "cancer_staging")


def load_ecog_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_extract(spark, source_dir, "ecog_score")


def load_all(spark: SparkSession, source_dir: str, root: str, database: str | None = None,
             names: tuple[str, ...] | None = EXTRACTS,
             after_commit: Callable[[str], None] | None = None) -> DataFrame:
    """Load a folder of extracts into tables under ``root``; safe to run again after a stop.

    Loads the tables ``names`` from Parquet or CSV; with ``names=None``, every known table
    whose extract the folder holds.
    Tables already committed in ``root``'s commit log are skipped; the others are
    written to fresh attempt folders and committed one by one. The catalog tables of
    ``database`` are (re)registered over the committed folders. Returns one row per
    table with extract rows, table rows and tenant partitions.
    """
    check_locations(source_dir, root)
    paths = landed_extracts(spark, source_dir)
    names = names or tuple(n for n in dict.fromkeys([*EXTRACTS, *ALL_TABLES]) if n in paths)
    if not names or set(names) - set(paths):
        raise ValueError(f"no extracts in {source_dir} for {sorted(set(names) - set(paths)) or 'any known table'}")
    log = CommitLog(spark, root)
    wh = Warehouse(spark, database or new_name("warehouse"), root)
    wh.create_database()
    committed = log.committed_tables()
    for name in names:
        spec = get_spec(name)
        done = committed.get(name)
        if done is None:
            location = log.new_attempt(name)
            extract = read_extract(spark, paths[name])
            df = conform(extract, spec)
            if spec.partition_by:
                writer = df.hint("rebalance", spec.partition_by).write.partitionBy(spec.partition_by)
            else:
                writer = df.hint("rebalance").write
            with compiled_conversions(spark):
                writer.mode("errorifexists").parquet(location)
            log.commit(name, location, extract.count())
            if after_commit is not None:
                after_commit(name)
            done = log.committed(name)
            committed[name] = done
        spark.sql(f"DROP TABLE IF EXISTS {wh.qualified(name)}")
        wh.create_table(spec, location=done["location"])
        if spec.partition_by:
            spark.sql(f"ALTER TABLE {wh.qualified(name)} RECOVER PARTITIONS")
    stats = []
    for name in names:
        spec = get_spec(name)
        partitions = tenant_partitions(spec.partition_by) if spec.partition_by else F.lit(0)
        stats.append(wh.read(spec).agg(
            F.lit(name).alias("table_name"),
            F.lit(committed[name]["rows_in_extract"]).cast("bigint").alias("rows_in_extract"),
            F.count(F.lit(1)).alias("rows_in_table"),
            F.coalesce(partitions, F.lit(0)).cast("bigint").alias("partitions"),
        ))
    return union_all(stats)


def tenant_partitions(column: str) -> Column:
    """The number of distinct tenant values, NULL counting as one."""
    return F.count_distinct(column) + F.max(F.col(column).isNull().cast("int"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def load_all_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all eleven extracts in one restartable run into a fresh warehouse folder."""
    return load_all(spark, source_dir, new_work_dir(spark, "load_all"), names=EXTRACTS)


# Extracts whose rows carry the upstream row hash, and so can be quarantined by row.
HASHED_EXTRACTS = tuple(n for n in EXTRACTS if n not in ("dim_dx_group", "data_lake_load_incremental_status"))


def _conversion_checks(raw: DataFrame, name: str) -> list[tuple[str, str, str | None, Column, Column]]:
    """(target, type, header, converted value, failed flag) for each declared column."""
    spec = get_spec(name)
    headers = resolve_headers(raw.columns, spec)
    types = {f.name: f.dataType for f in raw.schema.fields}
    out = []
    for c in spec.columns:
        h = headers[c.target]
        if h is None:
            out.append((c.target, c.dtype.simpleString(), None, F.lit(None), F.lit(False)))
            continue
        value = value_to_type(raw[h], types[h], c.dtype)
        failed = F.lit(False) if isinstance(c.dtype, T.StringType) else present(raw[h], types[h]) & value.isNull()
        out.append((c.target, c.dtype.simpleString(), h, value, failed))
    return out


def _hash_header(raw: DataFrame) -> str:
    for h in raw.columns:
        if fold_header(h) == "hashbytessha":
            return h
    raise ValueError("the extract has no row hash header")


def failed_conversions(raw: DataFrame, name: str) -> DataFrame:
    """Values present in the extract that do not convert to their declared type."""
    hash_col = _hash_header(raw)
    failures = [
        F.when(failed, F.struct(F.lit(target).alias("target_column"), F.lit(type_name).alias("target_type"),
                                raw[h].cast("string").alias("raw_value")))
        for target, type_name, h, _, failed in _conversion_checks(raw, name)
        if h is not None and type_name != "string"  # text always converts
    ]
    found = raw.select(raw[hash_col].cast("string").alias("row_hash"), F.inline(F.array_compact(F.array(*failures))))
    return found.select(
        F.lit(name).alias("table_name"), "row_hash", "target_column", "target_type", "raw_value"
    )


def quarantine_failed_conversions(spark: SparkSession, source_dir: str,
                                  warehouse: Warehouse | None = None) -> DataFrame:
    """Load the extracts and set aside every present value that cannot be converted.

    The tables keep all rows, with NULL for such values. The values, with their rows'
    hashes, go to a folder of this load under ``quarantine`` in the same warehouse and
    are returned as read back.
    """
    wh = warehouse or fresh_warehouse(spark, "quarantine")
    for n in HASHED_EXTRACTS:
        load_extract(spark, source_dir, n, wh)
    path = f"{wh.location}/quarantine/{new_name('load')}"
    parts = [failed_conversions(read_extract(spark, extract_path(source_dir, n)), n) for n in HASHED_EXTRACTS]
    out = union_all(parts).dropDuplicates(["table_name", "row_hash", "target_column"])
    out.write.mode("errorifexists").partitionBy("table_name").parquet(path)
    return spark.read.parquet(path).select(
        "table_name", "row_hash", "target_column", "target_type", "raw_value"
    )


def profile_extract(raw: DataFrame, name: str) -> DataFrame:
    """Per declared column: header present, rows, NULLs after loading and failed conversions.

    One pass over the extract computes every count in a single aggregation.
    """
    checks = _conversion_checks(raw, name)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (target, _, h, value, failed) in enumerate(checks):
        aggs.append(F.count_if(value.isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(failed).alias(f"f{i}"))
    counts = raw.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(target).alias("target_column"), F.lit(h is not None).alias("header_present"),
                 F.col(f"n{i}").alias("nulls"), F.col(f"f{i}").alias("failed"))
        for i, (target, _, h, _, _) in enumerate(checks)
    ])
    return counts.select(F.lit(name).alias("table_name"), "rows", F.inline(per_column)).select(
        "table_name", "target_column", "header_present", "rows", "nulls", "failed"
    )


def load_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile all eleven extracts against their specs."""
    return union_all([profile_extract(read_extract(spark, extract_path(source_dir, n)), n) for n in EXTRACTS])


def drift_rows(headers: list[str], name: str) -> list[tuple[str, str, str]]:
    """Headers as declared that are missing, and headers as sent that were not declared so.

    A renamed header appears as both, even if its spec lists the new form as an alternate.
    """
    spec = get_spec(name)
    resolved = resolve_headers(headers, spec, alternates=False)
    missing = [(name, c.source, "missing") for c in spec.columns if resolved[c.target] is None]
    extra = [(name, h, "extra") for h in unused_headers(headers, spec, alternates=False)]
    return missing + extra


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared source headers missing from each extract, and extract headers no mapping uses.

    Only the extracts' headers are read (file footers), never their rows.
    """
    rows = []
    for n in EXTRACTS:
        rows += drift_rows(read_extract(spark, extract_path(source_dir, n)).columns, n)
    schema = "table_name string, header string, kind string"
    return spark.createDataFrame(rows, schema)


def row_fingerprint(df: DataFrame) -> Column:
    """A 256-bit digest of every column of a row, to compare rows as multisets."""
    exact = [F.col(c).cast("string").alias(c) if kind.startswith("timestamp") else F.col(c)  # JSON cuts microseconds
             for c, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*exact)), 256)


def reconcile(extract: DataFrame, table: DataFrame, key: str = "client_id") -> DataFrame:
    """Compare a conformed extract and a table per ``key`` as multisets of rows.

    Rows are reduced to (key, fingerprint, count) before the comparison, so only
    digests, not whole rows, are shuffled.
    """
    def counts(df: DataFrame, label: str) -> DataFrame:
        return df.groupBy(key, row_fingerprint(df).alias("fp")).agg(F.count(F.lit(1)).alias(label))

    e, t = counts(extract, "e").alias("e"), counts(table, "t").alias("t")
    joined = e.join(t, F.col(f"e.{key}").eqNullSafe(F.col(f"t.{key}")) & (F.col("e.fp") == F.col("t.fp")), "full")
    e_n, t_n = F.coalesce("e.e", F.lit(0)), F.coalesce("t.t", F.lit(0))
    return joined.groupBy(F.coalesce(f"e.{key}", f"t.{key}").alias(key)).agg(
        F.sum(e_n).alias("extract_rows"), F.sum(t_n).alias("table_rows"),
        F.sum(F.greatest(e_n - t_n, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(t_n - e_n, F.lit(0))).alias("extra_rows"),
    )


def reconcile_extract_to_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the medical claims extract once, then reconcile it with the table per client."""
    spec = get_spec("fact_medical_claims")
    table = load_extract(spark, source_dir, "fact_medical_claims")
    extract = conform(read_extract(spark, extract_path(source_dir, "fact_medical_claims")), spec)
    return reconcile(extract, table)


# Extracts whose tables are partitioned by tenant.
PARTITIONED_EXTRACTS = tuple(n for n in EXTRACTS if get_spec(n).partition_by)


def partition_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each tenant-partitioned extract once and count rows per tenant partition."""
    wh = fresh_warehouse(spark, "partition_counts")
    parts = []
    for n in PARTITIONED_EXTRACTS:
        load_extract(spark, source_dir, n, wh)
        parts.append(wh.partition_counts(get_spec(n)).select(
            F.lit(n).alias("table_name"), F.col("client_id").cast("string").alias("client_id"), "rows"
        ))
    return union_all(parts)


def positional_mapping_of(name: str) -> tuple[list[str], list[tuple[str, str]]]:
    spec = get_spec(name)
    return spec.sources, [(c.target, c.type_name) for c in spec.columns]


def apply_positional_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the episodes extract to a positional mapping (here the episodes mapping)."""
    sources, targets = positional_mapping_of("episodes")
    return apply_mapping(read_extract(spark, extract_path(source_dir, "episodes")), sources, targets)


# Member-level extracts: every row belongs to one member token.
MEMBER_EXTRACTS = (
    "fact_medical_claims", "claim_diagnosis", "fact_pharmacy_claims", "beneficiary_details",
    "encounter_details", "measure_high_bp_code", "measure_health_tracker_hba1c_code", "episodes",
)


def erase_members(spark: SparkSession, source_dir: str, tokens: DataFrame | None = None) -> DataFrame:
    """Load the member-level extracts, then delete every row of the listed member tokens.

    ``tokens`` holds a ``health_token_id`` column; by default the request lists every
    token whose last hex digit is 0. Returns rows before, removed and after per table.
    """
    wh = fresh_warehouse(spark, "erase_members")
    tables = {n: load_extract(spark, source_dir, n, wh) for n in MEMBER_EXTRACTS}
    request = tokens
    if request is None:
        for n, t in tables.items():
            picked = t.select("health_token_id").where(F.lower(F.substring(F.hex("health_token_id"), -1, 1)) == "0")
            request = picked if request is None else request.unionByName(picked)
    work = new_work_dir(spark, "erasure_request")
    request.select("health_token_id").distinct().write.mode("errorifexists").parquet(work)
    tokens = spark.read.parquet(work)
    before = {n: t.count() for n, t in tables.items()}
    for n in MEMBER_EXTRACTS:
        erase_rows(wh, get_spec(n), tokens, "health_token_id")
    rows = []
    for n in MEMBER_EXTRACTS:
        after = wh.read(get_spec(n)).count()
        rows.append((n, before[n], before[n] - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


# Reference SQL (DuckDB, over the raw extracts registered as views by table name): the
# table after one load, for the extracts that send exactly the declared headers.
LOAD_CLAIM_DIAGNOSIS_SQL = spec_select_sql("claim_diagnosis")
LOAD_FACT_PHARMACY_CLAIMS_SQL = spec_select_sql("fact_pharmacy_claims")
LOAD_BENEFICIARY_DETAILS_SQL = spec_select_sql("beneficiary_details")
LOAD_PROVIDER_SQL = spec_select_sql("provider")
LOAD_ENCOUNTER_DETAILS_SQL = spec_select_sql("encounter_details")
LOAD_MEASURE_HIGH_BP_CODE_SQL = spec_select_sql("measure_high_bp_code")
LOAD_MEASURE_HEALTH_TRACKER_HBA1C_CODE_SQL = spec_select_sql("measure_health_tracker_hba1c_code")
LOAD_EPISODES_SQL = spec_select_sql("episodes")
LOAD_DIM_DX_GROUP_SQL = spec_select_sql("dim_dx_group")
LOAD_PATIENT_ACCOUNT_SQL = spec_select_sql("patient_account")
LOAD_ENCOUNTER_MEDICATION_SQL = spec_select_sql("encounter_medication")
LOAD_REFERRALS_SQL = spec_select_sql("referrals")
LOAD_CANCER_STAGING_SQL = spec_select_sql("cancer_staging")
LOAD_ECOG_SCORE_SQL = spec_select_sql("ecog_score")
APPLY_POSITIONAL_MAPPING_SQL = LOAD_EPISODES_SQL
# The claims feed sends MS-DRG as MS_DRG and no Unit column; the status feed sends
# OCM_(Y/N) as OCM_Y_N.
LOAD_FACT_MEDICAL_CLAIMS_SQL = spec_select_sql("fact_medical_claims", {"ms_drg_title": "MS_DRG", "unit": None})
LOAD_DATA_LAKE_LOAD_INCREMENTAL_STATUS_SQL = spec_select_sql("data_lake_load_incremental_status", {"ocm_yn": "OCM_Y_N"})
RECONCILE_EXTRACT_TO_TABLE_SQL = f"""
SELECT {sql_conversion("fact_medical_claims", "client_id")} AS client_id, count(*) AS extract_rows,
       count(*) AS table_rows, 0 AS missing_rows, 0 AS extra_rows
FROM fact_medical_claims GROUP BY 1
"""



def _quarantine_branches() -> str:
    branches = []
    for name in HASHED_EXTRACTS:
        spec = get_spec(name)
        hash_header = spec.column("hash_bytes_sha").source
        for c in spec.columns:
            if c.type_name == "string":
                continue
            text = f'CAST("{c.source}" AS VARCHAR)'
            branches.append(
                f"SELECT '{name}' AS table_name, CAST(\"{hash_header}\" AS VARCHAR) AS row_hash, "
                f"'{c.target}' AS target_column, '{c.type_name}' AS target_type, {text} AS raw_value "
                f"FROM {name} WHERE coalesce(trim({text}), '') <> '' AND {sql_conversion(name, c.target)} IS NULL"
            )
    return "\nUNION ALL\n".join(branches)


QUARANTINE_FAILED_CONVERSIONS_SQL = f"""
SELECT DISTINCT ON (table_name, row_hash, target_column) * FROM (
{_quarantine_branches()}
)
"""

PARTITION_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST({sql_conversion(n, 'client_id')} AS VARCHAR) AS client_id, count(*) AS rows "
    f"FROM {n} GROUP BY 2"
    for n in PARTITIONED_EXTRACTS
)

LOAD_ALL_EXTRACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_in_extract, count(*) AS rows_in_table, "
    + (f"count(DISTINCT {sql_conversion(n, 'client_id')}) + max(CASE WHEN {sql_conversion(n, 'client_id')} IS NULL "
       f"THEN 1 ELSE 0 END) AS partitions " if get_spec(n).partition_by else "0 AS partitions ")
    + f"FROM {n}"
    for n in EXTRACTS
)

# The erasure request lists every member token whose last hex digit is 0, so a row is
# removed exactly when its own token ends in 0.
ERASE_MEMBERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_before, "
    f"count(*) FILTER (WHERE lower(right(hex({sql_conversion(n, 'health_token_id')}), 1)) = '0') AS rows_removed, "
    f"count(*) - count(*) FILTER (WHERE lower(right(hex({sql_conversion(n, 'health_token_id')}), 1)) = '0') "
    f"AS rows_after FROM {n}"
    for n in MEMBER_EXTRACTS
)


# Headers the feeds send in another form than declared (None: not sent at all).
FEED_HEADERS = {
    "fact_medical_claims": {"ms_drg_title": "MS_DRG", "unit": None},
    "data_lake_load_incremental_status": {"ocm_yn": "OCM_Y_N"},
}


def _profile_branches() -> str:
    branches = []
    for name in EXTRACTS:
        for c in get_spec(name).columns:
            header = FEED_HEADERS.get(name, {}).get(c.target, c.source)
            if header is None:
                branches.append(f"SELECT '{name}' AS table_name, '{c.target}' AS target_column, false AS header_present, "
                                f"count(*) AS rows, count(*) AS nulls, 0 AS failed FROM {name}")
                continue
            value = sql_conversion(name, c.target, header)
            text = f'CAST("{header}" AS VARCHAR)'
            branches.append(
                f"SELECT '{name}' AS table_name, '{c.target}' AS target_column, true AS header_present, "
                f"count(*) AS rows, count(*) FILTER (WHERE {value} IS NULL) AS nulls, "
                f"count(*) FILTER (WHERE coalesce(trim({text}), '') <> '' AND {value} IS NULL) AS failed FROM {name}"
            )
    return "\nUNION ALL\n".join(branches)


LOAD_PROFILE_SQL = _profile_branches()


def _declared_headers_sql() -> str:
    rows = ", ".join(
        "('{}', '{}')".format(n, c.source.replace("'", "''")) for n in EXTRACTS for c in get_spec(n).columns
    )
    return f"SELECT * FROM (VALUES {rows}) AS d(table_name, header)"


SCHEMA_DRIFT_REPORT_SQL = f"""
WITH declared AS ({_declared_headers_sql()}),
sent AS (SELECT table_name, column_name AS header FROM information_schema.columns
         WHERE table_name IN ({", ".join(f"'{n}'" for n in EXTRACTS)})),
matched AS (
  SELECT d.table_name, d.header AS declared, s.header AS sent FROM declared d JOIN sent s
    ON d.table_name = s.table_name AND lower(trim(d.header)) = lower(trim(s.header)))
SELECT table_name, header, 'missing' AS kind FROM declared d
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.table_name = d.table_name AND m.declared = d.header)
UNION ALL
SELECT table_name, header, 'extra' FROM sent s
WHERE NOT EXISTS (SELECT 1 FROM matched m WHERE m.table_name = s.table_name AND m.sent = s.header)
"""
