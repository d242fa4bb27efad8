"""Load Parquet data and metadata tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.validate import Validation
from recordflow.storage import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_rule_set(field_rules_df: DataFrame, name: str) -> list[Validation]:
    """Load a rule set's validations from a table with `rule_id`, `rule_set`, `field` and `validations` columns.

    Each (field, rule) pair is deduplicated to its first occurrence in Spark, so duplicates never reach the driver.
    """
    rule_set_df = field_rules_df.filter(F.col("rule_set") == name)
    exploded_df = rule_set_df.select(
        "rule_id", "field", F.posexplode("validations").alias("place", "rule")
    )
    deduped_df = exploded_df.groupBy("field", "rule").agg(
        F.min(F.struct("rule_id", "place")).alias("first")
    )
    return [
        Validation(field, [rule])
        for field, rule, _ in sorted(deduped_df.collect(), key=lambda row: row.first)
    ]
