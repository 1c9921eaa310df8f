"""Reconcile the stored star schema against the staging tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.aggregates import total
from playmart.operators.frames import union_all
from playmart.plans.parsing import read_new_events, read_new_songs
from playmart.plans.star import TableReader, make_star_reader
from playmart.schema import FACT_SONGPLAYS, STAR_TABLES, TableSpec
from playmart.session import materialize
from playmart.sources.tables import read_staging


def star_consistency_check(
    read: TableReader, events: DataFrame, songs: DataFrame
) -> DataFrame:
    """Compare each star table row by row, including duplicates, with a rebuild from staging.

    ``missing_rows`` indicates an interrupted load or newer data in staging. ``surplus_rows``
    indicates that a load appended the history again. Fact rows are wide and nearly all distinct,
    so their SHA-256 digests are shuffled and compared instead of the full rows.
    """

    def compare_table(spec: TableSpec) -> DataFrame:
        stored = read(spec.name).withColumn("is_stored", F.lit(True))
        expected = make_star_reader(events, songs)(spec.name).withColumn(
            "is_stored", F.lit(False)
        )
        group_keys = [_digest(spec)] if spec == FACT_SONGPLAYS else spec.columns
        row_counts = (
            stored.unionByName(expected)
            .groupBy(*group_keys)
            .agg(
                F.expr("count_if(is_stored) AS have"),
                F.expr("count_if(NOT is_stored) AS want"),
            )
        )
        return row_counts.agg(
            F.lit(spec.name).alias("table_name"),
            total("have").alias("stored_rows"),
            total("want").alias("expected_rows"),
            total(F.expr("greatest(want - have, 0)")).alias("missing_rows"),
            total(F.expr("greatest(have - want, 0)")).alias("surplus_rows"),
        )

    results = union_all(map(compare_table, STAR_TABLES))
    return results.selectExpr("*", "missing_rows + surplus_rows = 0 AS passed")


def _digest(spec: TableSpec) -> Column:
    """Hash a row with SHA-256, length-prefixing values so distinct rows never serialize alike."""
    values = [F.col(name).cast("string") for name in spec.columns]
    parts = [
        part
        for value in values
        for part in (F.nvl(F.octet_length(value), F.lit(-1)), value)
    ]
    return F.unhex(
        F.sha2(F.concat_ws(":", *(part.cast("string") for part in parts)), 256)
    )


def run_star_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows missing from the historical star schema once the delivery is staged."""
    events, songs = read_staging(spark, data_dir)
    new_events = materialize(read_new_events(spark, data_dir), "new-events")
    new_songs = materialize(read_new_songs(spark, data_dir), "new-songs")
    star_reader = make_star_reader(events, songs)
    return star_consistency_check(
        star_reader, events.union(new_events), songs.union(new_songs)
    )
