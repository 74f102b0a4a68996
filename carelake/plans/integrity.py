"""Checks that tables of the warehouse fit together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.inputs import conformed, sql_conversion

#: References between tables: (child table, child column, parent table, parent column).
REFERENCES = (
    ("claim_diagnosis", "claim_key", "fact_medical_claims", "claim_key"),
    ("encounter_medication", "hospitalization_id", "encounter_details", "hospitalization_id"),
    ("fact_medical_claims", "rendering_provider_id", "provider", "target_provider_id"),
    *((child, "health_token_id", "beneficiary_details", "health_token_id") for child in (
        "fact_medical_claims", "fact_pharmacy_claims", "encounter_details", "episodes", "patient_account",
        "encounter_medication", "referrals", "cancer_staging", "ecog_score")),
)


def _key(df: DataFrame, column: str):
    """A key in one form for all references: integers by value, whatever their type."""
    value = F.col(column)
    return value if dict(df.dtypes)[column] == "binary" else value.cast("string").cast("binary")


def warehouse_key_check(spark: SparkSession, source_dir: str,
                        references: tuple[tuple[str, str, str, str], ...] = REFERENCES) -> DataFrame:
    """Keys of child tables that their parent tables lack, counted for each reference.

    Every child table is read once and reduced to one row for each key, with the number of
    its rows, before anything is shuffled; so a key that fills a third of a table weighs no
    more than others. These counts meet the distinct keys of all parents in a single join.
    """
    keys, parents = [], []
    for child in dict.fromkeys(r[0] for r in references):
        rows = conformed(spark, source_dir, child)
        keys.append(rows.select(F.inline(F.array(*[
            F.struct(F.lit(number).alias("reference"), F.lit(f"{parent}.{parent_column}").alias("parent"),
                     _key(rows, column).alias("key"))
            for number, (table, column, parent, parent_column) in enumerate(references) if table == child]))))
    for parent, column in dict.fromkeys((r[2], r[3]) for r in references):
        rows = conformed(spark, source_dir, parent)
        parents.append(rows.select(F.lit(f"{parent}.{column}").alias("parent"), _key(rows, column).alias("key")))
    counted = reduce(DataFrame.unionAll, keys).groupBy("reference", "parent", "key").agg(F.count(F.lit(1)).alias("n"))
    known = reduce(DataFrame.unionAll, parents).distinct().withColumn("known", F.lit(True))
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    found = counted.join(known, ["parent", "key"], "left").groupBy("reference").agg(
        F.sum("n").alias("child_rows"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_keys"),
        F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"))
    listed = spark.createDataFrame(
        [(i, child, column, parent) for i, (child, column, parent, _) in enumerate(references)],
        "reference int, child_table string, child_column string, parent_table string")
    return listed.join(found, "reference", "left").select("child_table", "child_column", "parent_table", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("child_rows", "null_keys", "orphan_rows", "orphan_keys")])


# Reference SQL (DuckDB, over the raw extracts registered as views by table name).
WAREHOUSE_KEY_CHECK_SQL = "\nUNION ALL\n".join(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS child_rows,
       count(*) FILTER (WHERE k IS NULL) AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND k NOT IN (SELECT {sql_conversion(parent, parent_column)} FROM {parent}
                        WHERE {sql_conversion(parent, parent_column)} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT k) FILTER (WHERE k NOT IN (SELECT {sql_conversion(parent, parent_column)} FROM {parent}
                        WHERE {sql_conversion(parent, parent_column)} IS NOT NULL)) AS orphan_keys
FROM (SELECT {sql_conversion(child, column)} AS k FROM {child})""" for child, column, parent, parent_column in REFERENCES)
