"""Pre-load checks that compare a delivery with the staged history.

Loads never deduplicate, and an unrecognized key leaves its intended column null. Redelivered files
and keys renamed upstream therefore both load without an error. These checks detect them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.aggregates import sum_if
from playmart.operators.frames import union_all
from playmart.operators.pruning import find_duplicate_candidates
from playmart.plans.parsing import read_new_events, read_new_songs
from playmart.quality.tables import null_counts
from playmart.schema import LOG_DATA, SONG_DATA
from playmart.session import materialize
from playmart.sources.tables import read_events, read_staging_by_name


def delivery_overlap(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Count new, already staged and duplicate rows for each ``file_path`` in ``new_events``.

    ``staged_rows`` match a row of ``events`` on every column. In each remaining group of identical
    rows, one row from the file whose path sorts first is new, and the rest are ``repeated_rows``.
    """
    columns = list(LOG_DATA.columns)
    new_events = materialize(new_events.select("file_path", *columns), "new-events")
    combined = union_all([new_events, find_duplicate_candidates(events, new_events)])
    # Staged rows have a null path and sort first. A window partition has at most one row per file.
    path_window = Window.partitionBy(*columns).orderBy("file_path")
    flagged_counts = combined.groupBy(*columns, "file_path").agg(
        F.count("*").alias("copies"),
        F.first("file_path").over(path_window).isNull().alias("is_staged"),
        (F.row_number().over(path_window) == 1).alias("is_first"),
    )
    return (
        flagged_counts.filter("file_path IS NOT NULL")
        .groupBy("file_path")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_if("is_first").alias("new_rows"),
            sum_if(F.col("is_staged"), "copies").alias("staged_rows"),
        )
        .selectExpr("*", "row_count - new_rows - staged_rows AS repeated_rows")
    )


def delivery_null_drift(
    tables: Mapping[str, DataFrame],
    new_tables: Mapping[str, DataFrame],
    tolerance: float = 0.1,
) -> DataFrame:
    """Compare each column's null rate between ``tables`` and ``new_tables``.

    The rate is null for an empty table. A column has ``drifted`` if its two rates differ by more
    than ``tolerance``.
    """

    def compute_null_rates(
        tables_by_name: Mapping[str, DataFrame], alias: str
    ) -> DataFrame:
        rate_expr = f"try_divide(null_count, null_count + non_null_count) AS {alias}"
        return null_counts(tables_by_name).selectExpr(
            "table_name", "column_name", rate_expr
        )

    staged_rate = F.max("staged_share")
    delivered_rate = F.max("delivered_share")
    return (
        union_all(
            [
                compute_null_rates(tables, "staged_share"),
                compute_null_rates(new_tables, "delivered_share"),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            staged_rate.alias("staged_share"),
            delivered_rate.alias("delivered_share"),
            F.coalesce(
                F.abs(delivered_rate - staged_rate) > tolerance, F.lit(False)
            ).alias("drifted"),
        )
    )


def run_delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events per file that are already staged or duplicated within the delivery."""
    new_events = read_new_events(spark, data_dir, keep=["file_path"])
    return delivery_overlap(read_events(spark, data_dir), new_events)


def run_delivery_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns whose null rate in the delivery has drifted from the staged history."""
    new_tables = {
        LOG_DATA.name: read_new_events(spark, data_dir),
        SONG_DATA.name: read_new_songs(spark, data_dir),
    }
    return delivery_null_drift(read_staging_by_name(spark, data_dir), new_tables)
