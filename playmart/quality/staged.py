"""Staging table checks: column profiling and detection of missing or duplicate events."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from playmart.functions.aggregates import total, sum_if
from playmart.functions.events import SONG_KEY, rename_to_song_key, all_not_null
from playmart.functions.time import event_time, is_valid_timestamp, utc_date, utc_hour
from playmart.operators.frames import union_all
from playmart.schema import quoted, quote_sql_string
from playmart.sources.tables import read_events, read_staging, read_staging_by_name

# Items per bitset word. Leaving headroom below the sign bit prevents arithmetic overflow.
_BITS_PER_WORD = 62


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column: exact distinct and top-value counts, string lengths and numeric range.

    All columns of a table are counted in a single scan.
    """
    fields = [(name, field) for name, df in tables.items() for field in df.schema]
    indexed_fields = [
        (index, name, field) for index, (name, field) in enumerate(fields)
    ]

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        stack_args = [
            f"{index}, {_slots(field)}"
            for index, table_name, field in indexed_fields
            if table_name == name
        ]
        return df.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (no, text, whole, number)"
        )

    profiles = (
        union_all(unpivot_table(name, df) for name, df in tables.items())
        .filter("text IS NOT NULL OR whole IS NOT NULL OR number IS NOT NULL")
        .groupBy("no", "text", "whole", "number")
        .count()
        .withColumn("number", F.expr("coalesce(number, CAST(whole AS decimal(38,5)))"))
        .groupBy("no")
        .agg(
            F.count("*").alias("different"),
            F.max("count").alias("top"),
            sum_if(F.col("text") == "", "count").alias("empty"),
            F.max(F.length("text")).alias("longest"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    values_sql = ", ".join(
        f"({index}, {quote_sql_string(name)}, {quote_sql_string(field.name.lower())}, {_is_text(field)})"
        for index, name, field in indexed_fields
    )
    column_metadata = profiles.sparkSession.sql(
        f"VALUES {values_sql} t(no, table_name, column_name, is_text)"
    )
    return column_metadata.join(profiles, "no", "left").selectExpr(
        "table_name",
        "column_name",
        "coalesce(different, 0) AS distinct_count",
        "coalesce(top, 0) AS top_count",
        "IF(is_text, coalesce(empty, 0), NULL) AS empty_count",
        "IF(is_text, longest, NULL) AS max_length",
        "min_value",
        "max_value",
    )


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _slots(field: StructField) -> str:
    """Build SQL casting a column into a string, bigint or decimal slot, with the other two null."""
    if isinstance(field.dataType, NumericType):
        target_type = (
            "bigint" if isinstance(field.dataType, IntegralType) else "decimal(38,5)"
        )
    else:
        target_type = "string"
    return ", ".join(
        f"CAST({quoted(field.name) if slot_type == target_type else 'NULL'} AS {slot_type})"
        for slot_type in ("string", "bigint", "decimal(38,5)")
    )


def daily_reconciliation(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Count daily events with no song key, a catalog match or no match, and their fact rows."""
    daily_counts = events.groupBy(
        event_time().cast("date").alias("event_date"), *SONG_KEY
    ).count()
    catalog_counts = (
        rename_to_song_key(songs).groupBy(*SONG_KEY).agg(F.count("*").alias("copies"))
    )
    has_song_key = all_not_null(*SONG_KEY)
    is_matched = all_not_null("copies")
    return (
        daily_counts.join(catalog_counts, SONG_KEY, "left")
        .groupBy("event_date")
        .agg(
            total("count").alias("log_rows"),
            sum_if(~has_song_key, "count").alias("songless_rows"),
            sum_if(is_matched, "count").alias("matched_rows"),
            sum_if(has_song_key & ~is_matched, "count").alias("unmatched_rows"),
            total(F.col("count") * F.col("copies")).alias("fact_rows"),
        )
        .selectExpr(
            "*", "try_divide(matched_rows, matched_rows + unmatched_rows) AS match_rate"
        )
    )


def session_gap_check(events: DataFrame) -> DataFrame:
    """Find sessions with missing or duplicate item numbers between 0 and their last item.

    Items are packed into bitsets before the shuffle, so most sessions shuffle as a single row.
    """
    bitset_words = (
        events.filter("sessionid IS NOT NULL AND iteminsession >= 0")
        .groupBy(
            F.col("sessionid").alias("session_id"),
            F.expr(f"iteminsession div {_BITS_PER_WORD} AS no"),
        )
        .agg(
            F.expr(f"bit_or(shiftleft(1L, iteminsession % {_BITS_PER_WORD})) AS bits"),
            F.max("iteminsession").alias("last_item"),
            F.count("*").alias("rows"),
        )
    )
    next_word_index = F.lead("no").over(Window.partitionBy("session_id").orderBy("no"))
    # Adding 1 clears the trailing set bits, whose count is the index of the word's first unset bit.
    first_gap_expr = f"""CASE WHEN bit_count(bits) < {_BITS_PER_WORD} OR next_no IS DISTINCT FROM no + 1
                          THEN no * {_BITS_PER_WORD} + bit_count(bits & ~(bits + 1)) END"""
    return (
        bitset_words.withColumn("next_no", next_word_index)
        .groupBy("session_id")
        .agg(
            F.max("last_item").alias("last_item"),
            F.sum(F.bit_count("bits")).alias("items"),
            F.sum("rows").alias("rows"),
            F.expr(f"IF(min(no) > 0, 0, min({first_gap_expr})) AS first_free"),
        )
        .selectExpr(
            "session_id",
            "last_item",
            "last_item + 1L - items AS missing_items",
            "int(IF(first_free < last_item, first_free, NULL)) AS first_missing",
            "rows - items AS surplus_rows",
        )
        .filter("missing_items > 0 OR surplus_rows > 0")
    )


def hourly_volume_check(events: DataFrame, factor: float = 3) -> DataFrame:
    """Compare each hour's event count with its hour-of-day median, for every day with events."""
    counts_by_day = (
        events.filter(is_valid_timestamp())
        .groupBy(utc_date().alias("event_date"), utc_hour().alias("hour"))
        .count()
        .groupBy("event_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            )
        )
    )
    hourly_counts = counts_by_day.selectExpr(
        "*", "explode(sequence(0, 23)) AS hour"
    ).selectExpr(
        "event_date",
        "hour",
        "coalesce(try_element_at(by_hour, hour), 0) AS event_count",
    )
    count = F.col("event_count")
    median = F.col("usual_count")
    volume_status = F.when(factor * count < median, "low").when(
        count > factor * median, "high"
    )
    return hourly_counts.withColumn(
        "usual_count", F.percentile(count, 0.5).over(Window.partitionBy("hour"))
    ).withColumn("verdict", volume_status.otherwise("normal"))


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column: cardinality, skew, empty strings, lengths and ranges."""
    return column_profile(read_staging_by_name(spark, data_dir))


def run_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily staged event counts with the fact rows they produce."""
    return daily_reconciliation(*read_staging(spark, data_dir))


def run_session_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose item numbers indicate missing or duplicate events."""
    return session_gap_check(read_events(spark, data_dir))


def run_hourly_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with unusually low or high event volume, such as outages and duplicate loads."""
    return hourly_volume_check(read_events(spark, data_dir))
