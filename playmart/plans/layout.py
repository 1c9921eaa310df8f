"""Physical layouts: events partitioned by file date and star tables bucketed by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.aggregates import sum_if
from playmart.functions.time import utc_date
from playmart.operators.frames import union_all
from playmart.plans.parsing import FILE_DATE_COLUMNS, read_new_events
from playmart.plans.star import TableReader, make_star_reader
from playmart.schema import ID_COLUMNS, TableSpec
from playmart.session import map_concurrently
from playmart.sources.tables import read_staging
from playmart.sources.warehouse import Table, Warehouse


def write_partitioned_by_file_date(warehouse: Warehouse, events: DataFrame) -> Table:
    """Write typed events partitioned by file date, overwriting only the affected partitions.

    Rebalancing keeps the file count per day low and splits days that are too large for one task.
    """
    table = warehouse.ensure(
        TableSpec.like("events_by_file_date", events, partition_by=FILE_DATE_COLUMNS)
    )
    table.replace_partitions(events.hint("rebalance", *FILE_DATE_COLUMNS))
    return table


def arrival_delays(stored_events: DataFrame) -> DataFrame:
    """Count events by file date and ``days_late``, which is null without ``ts`` or a valid file date."""
    # Date parts are never null, but Spark reads empty partition values back as null.
    events = stored_events.fillna("", subset=FILE_DATE_COLUMNS)
    date_str = F.concat_ws("-", *FILE_DATE_COLUMNS)
    file_date = F.when(
        date_str.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), date_str
    ).try_cast("date")
    days_late = F.datediff(file_date, utc_date()).alias("days_late")
    return events.groupBy(*FILE_DATE_COLUMNS, days_late).agg(
        F.count("*").alias("event_count")
    )


def distribute(
    warehouse: Warehouse, name: str, df: DataFrame, key: str, slices: int
) -> Table:
    """Write ``df`` to ``<name>_by_<key>``, bucketed so that joins on ``key`` avoid a shuffle.

    Each task writes its own file for every bucket (slice). This produces more files than
    repartitioning by bucket first, but avoids sending all rows of a hot key to a single task.
    """
    spec = TableSpec.like(f"{name}_by_{key}", df).distributed(key, slices)
    return warehouse.create(spec, df)


def slice_balance(table: Table) -> DataFrame:
    """Return one row of skew statistics for a bucketed table, computed from its files."""
    key = table.spec.distribute_by
    # Read by path so the scan is not limited to one task per bucket.
    reader = table.spark.read.schema(table.spec.schema)
    df = reader.parquet(table.location.path, recursiveFileLookup=True)
    bucket_id = F.expr(
        "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
    )
    key_bucket_counts = df.groupBy(
        F.col(key).alias("key"), bucket_id.alias("slice")
    ).count()
    subtotals = key_bucket_counts.groupingSets(
        [["key"], ["slice"]], "key", "slice"
    ).agg(
        (F.grouping("slice") == 1).alias("is_key"),
        F.sum("count").alias("rows"),
        F.count("*").alias("cells"),
    )
    return subtotals.agg(
        F.lit(key).alias("key_column"),
        sum_if(F.col("is_key"), "rows").alias("row_count"),
        F.count_if("is_key").alias("key_count"),
        F.expr("coalesce(max(rows) FILTER (WHERE is_key), 0)").alias(
            "largest_key_rows"
        ),
        F.expr("count_if(is_key AND cells > 1)").alias("split_keys"),
        F.expr("coalesce(max(rows) FILTER (WHERE NOT is_key), 0)").alias(
            "largest_slice_rows"
        ),
    )


def distribute_star_tables(
    warehouse: Warehouse, read_table: TableReader, slices: int = 16
) -> DataFrame:
    """Bucket each star table that has an ID column by that column, and report its skew statistics."""

    def write_and_measure_skew(name: str) -> DataFrame:
        table = distribute(warehouse, name, read_table(name), ID_COLUMNS[name], slices)
        return slice_balance(table).select(F.lit(name).alias("table_name"), "*")

    return union_all(
        map_concurrently(warehouse.spark, write_and_measure_skew, list(ID_COLUMNS))
    )


def run_partition_events_by_file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the delivered events partitioned by file date, and report their arrival delays."""
    events = read_new_events(spark, data_dir, keep=FILE_DATE_COLUMNS)
    return arrival_delays(
        write_partitioned_by_file_date(Warehouse.scratch(spark), events).read()
    )


def run_distribute_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact and dimension tables bucketed by ID, and report their skew statistics."""
    return distribute_star_tables(
        Warehouse.scratch(spark), make_star_reader(*read_staging(spark, data_dir))
    )
