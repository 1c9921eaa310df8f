"""Key uniqueness, referential integrity and join fan-out checks for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.aggregates import total, sum_if
from playmart.functions.events import all_not_null
from playmart.operators.frames import union_all
from playmart.plans.star import TableReader, make_star_reader
from playmart.schema import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    ID_COLUMNS,
)
from playmart.sources.tables import read_staging

# Join key between each dimension and the fact table.
FOREIGN_KEY_COLUMNS = {
    DIM_USERS.name: "user_id",
    DIM_SONGS.name: "song_id",
    DIM_ARTISTS.name: "artist_id",
    DIM_TIME.name: "start_time",
}


def key_check(read: TableReader) -> DataFrame:
    """Count null-key rows, duplicate keys and keys with conflicting rows for each id column."""

    def check_table(name: str, key: str) -> DataFrame:
        df = read(name)
        row_counts = df.groupBy(*df.columns).count()
        key_counts = row_counts.groupBy(key).agg(
            F.sum("count").alias("rows"), F.count("*").alias("variants")
        )
        has_key = F.col(key).isNotNull()
        return key_counts.agg(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("key_column"),
            total("rows").alias("row_count"),
            sum_if(~has_key, "rows").alias("null_key_rows"),
            F.count(key).alias("key_count"),
            F.count_if(has_key & (F.col("rows") > 1)).alias("repeated_keys"),
            F.count_if(has_key & (F.col("variants") > 1)).alias("conflicting_keys"),
        )

    return union_all(check_table(name, key) for name, key in ID_COLUMNS.items())


def dimension_link_check(read: TableReader) -> DataFrame:
    """Count fact rows with zero, one or multiple matches in each dimension, and the join size.

    The join size is computed by multiplying per-key counts from both sides; the join is never run.
    """
    fact = read(FACT_SONGPLAYS.name)
    stack_args = ", ".join(
        f"'{name}', string({column})" for name, column in FOREIGN_KEY_COLUMNS.items()
    )
    fact_keys = fact.selectExpr(
        f"stack({len(FOREIGN_KEY_COLUMNS)}, {stack_args}) AS (dimension, value)"
    )
    dimension_keys = [
        read(name).selectExpr(
            f"'{name}' AS dimension", f"string({column}) AS value", "1 AS in_dim"
        )
        for name, column in FOREIGN_KEY_COLUMNS.items()
    ]
    # Placeholders affect no counts; they keep each dimension listed when all tables are empty.
    placeholders = fact.sparkSession.range(1).select(
        F.explode(F.lit([*FOREIGN_KEY_COLUMNS])).alias("dimension")
    )
    key_counts = (
        union_all(
            [fact_keys.withColumn("in_fact", F.lit(1)), *dimension_keys, placeholders]
        )
        .groupBy("dimension", "value")
        .agg(F.count("in_fact").alias("fact_rows"), F.count("in_dim").alias("dim_rows"))
    )
    has_key = F.col("value").isNotNull()
    match_count = F.col("dim_rows")
    return key_counts.groupBy("dimension").agg(
        sum_if(~has_key, "fact_rows").alias("null_rows"),
        sum_if(has_key & (match_count == 0), "fact_rows").alias("orphan_rows"),
        sum_if(has_key & (match_count == 1), "fact_rows").alias("single_rows"),
        sum_if(has_key & (match_count > 1), "fact_rows").alias("multiple_rows"),
        sum_if(has_key, F.col("fact_rows") * match_count).alias("joined_rows"),
    )


def join_fanout_audit(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Find played songs with duplicate catalog entries and count the extra fact rows they cause."""
    join_keys = ["title", "artist_name"]
    duplicates = (
        songs.filter(all_not_null(*join_keys))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("catalog_rows"),
            F.count_distinct("song_id").alias("song_ids"),
        )
        .filter("catalog_rows > 1")
    )
    events_by_song = events.selectExpr(
        "song AS title", "artist AS artist_name"
    ).groupBy(*join_keys)
    return duplicates.join(
        events_by_song.agg(F.count("*").alias("log_rows")), join_keys
    ).selectExpr(
        "*",
        "catalog_rows * log_rows AS fact_rows",
        "(catalog_rows - 1) * log_rows AS extra_rows",
    )


def run_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star tables' id columns for null, duplicate and conflicting keys."""
    return key_check(make_star_reader(*read_staging(spark, data_dir)))


def run_dimension_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each foreign key of the fact table for orphan rows and join fan-out."""
    return dimension_link_check(make_star_reader(*read_staging(spark, data_dir)))


def run_join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate catalog entries that cause join fan-out in the fact table."""
    return join_fanout_audit(*read_staging(spark, data_dir))
