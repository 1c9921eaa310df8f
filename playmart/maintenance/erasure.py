"""Erase users' PII from staging and the star schema while preserving play counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.events import has_user
from playmart.functions.time import midnight_ms
from playmart.operators.skew import salted_join
from playmart.plans.pipeline import create_scratch_staging
from playmart.plans.star import load_star_schema
from playmart.quality.tables import null_check, value_counts
from playmart.schema import DIM_USERS, FACT_SONGPLAYS, LOG_DATA
from playmart.session import map_concurrently, materialize
from playmart.sources.warehouse import Warehouse

# PII columns per table. The user id column must come first.
_PII_COLUMNS = {
    LOG_DATA.name: "userid firstname lastname gender location registration useragent".split(),
    FACT_SONGPLAYS.name: "user_id songplay_id location user_agent".split(),
    DIM_USERS.name: list(DIM_USERS.columns),
}


def erase_users(warehouse: Warehouse, users: DataFrame) -> list[str]:
    """Null out each ``user_id``'s PII in events and plays, and delete their user dimension rows.

    Each table that still contains one of the users is rewritten in a single commit, so a rerun
    completes an interrupted erasure and is otherwise a no-op. Quarantined rows and the keyed
    tables are not modified.

    No files are physically deleted. Returns these tables' unreferenced folders: the erasure is
    complete only once the storage owner has expired them.
    """
    target_users = materialize(
        users.selectExpr("user_id AS _id", "true AS _erase").distinct(), "users"
    )

    def erase_from_table(name: str) -> None:
        pii_cols = _PII_COLUMNS[name]

        def flag_for_erasure(df: DataFrame) -> DataFrame:
            return salted_join(
                df.withColumn("_id", F.col(pii_cols[0])), target_users, "_id", "left"
            )

        def redact_pii(df: DataFrame) -> DataFrame:
            is_retained = F.isnull("_erase")
            redacted = flag_for_erasure(df).withColumns(
                {c: F.when(is_retained, F.col(c)) for c in pii_cols}
            )
            return redacted.filter(is_retained | F.lit(name != DIM_USERS.name)).select(
                df.columns
            )

        table = warehouse.table(name)
        if not flag_for_erasure(table.read()).filter("_erase").isEmpty():
            table.rewrite(redact_pii)

    map_concurrently(warehouse.spark, erase_from_table, list(_PII_COLUMNS))
    return [
        folder.path
        for name in _PII_COLUMNS
        for folder in warehouse.unused_folders(name)
    ]


def find_inactive_users(events: DataFrame, since: dt.date) -> DataFrame:
    """Return each ``user_id`` whose last event is before ``since``."""
    last_seen = (
        events.filter(has_user())
        .groupBy(F.col("userid").alias("user_id"))
        .agg(F.max("ts"))
    )
    return last_seen.filter(F.col("max(ts)") < midnight_ms(since)).select("user_id")


def run_erase_users(
    spark: SparkSession, data_dir: str, since: dt.date = dt.date(2025, 1, 1)
) -> DataFrame:
    """Build the warehouse, erase inactive users, and count the erased values per column."""
    warehouse = create_scratch_staging(spark, data_dir)
    key_cols = ["table_name", "column_name"]
    load_star_schema(warehouse)
    before = materialize(
        null_check(warehouse).selectExpr(*key_cols, "non_null_count AS before")
    )
    erase_users(warehouse, find_inactive_users(warehouse.read(LOG_DATA.name), since))
    after = value_counts(warehouse)
    erased_count_expr = "before - non_null_count AS erased_count"
    return after.join(before, key_cols).selectExpr(*after.columns, erased_count_expr)
