"""Row count and null checks for all warehouse tables, and the data quality report.

Tables and columns are discovered from the warehouse catalog, so new tables are checked
automatically. Each table is scanned once for all of its columns.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.plans.star import create_scratch_star_schema
from playmart.schema import quoted, quote_sql_string, get_max_length, to_dataframe_type
from playmart.session import scratch_path
from playmart.sources.files import Location
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# At most 20% of a column's values may be null.
WITHIN_THRESHOLD = "5 * null_count <= null_count + non_null_count AS within_threshold"

_COUNT_HEADING = ["# Count Check", "|Table|Count|Passed|", "|-----|-----|------|"]
_NULL_HEADING = [
    "# Null Check",
    "|Table|Column|Null|Non-Null|Passed|",
    "|-----|------|----|--------|------|",
]


def count_check(warehouse: Warehouse) -> DataFrame:
    """Return each table's ``row_count``, with ``passed`` set if the table is not empty."""
    counts_df = union_all(
        warehouse.read(name).selectExpr(
            f"{quote_sql_string(name)} AS table_name", "count(*) AS row_count"
        )
        for name in _table_names(warehouse)
    )
    return counts_df.selectExpr("*", "row_count <> 0 AS passed")


def null_check(warehouse: Warehouse) -> DataFrame:
    """Return each column's null and non-null counts, with two pass/fail flags.

    ``passed`` is the report's legacy rule (20% of the null count is less than the row count),
    which only fails for empty tables. Use ``within_threshold`` for alerting: it requires a null
    rate of at most 20%.
    """
    tables = {name: warehouse.read(name) for name in _table_names(warehouse)}
    return null_counts(tables).selectExpr(
        "*",
        "null_count * 0.2 < null_count + non_null_count AS passed",
        WITHIN_THRESHOLD,
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``null_count`` and ``non_null_count`` per ``table_name`` and ``column_name``."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        counts_df = df.selectExpr(
            f"{quote_sql_string(name)} AS table_name", *build_count_exprs(df.columns)
        )
        return unpivot_null_counts(counts_df, "table_name", df.columns)

    return union_all(count_nulls(name, df) for name, df in tables.items())


def build_count_exprs(columns: list[str]) -> list[str]:
    """Build SQL aggregates for the row and non-null counts used by ``unpivot_null_counts``."""
    counts_sql = ", ".join(f"count({quoted(column)})" for column in columns)
    return ["count(*) AS row_count", f"array({counts_sql}) AS value_counts"]


def unpivot_null_counts(
    counts_df: DataFrame, key_column: str, columns: list[str]
) -> DataFrame:
    """Unpivot ``build_count_exprs`` results to one row of null and non-null counts per column."""
    names_sql = ", ".join(quote_sql_string(column.lower()) for column in columns)
    return counts_df.selectExpr(
        key_column, "row_count", "posexplode(value_counts)"
    ).selectExpr(
        key_column,
        f"array({names_sql})[pos] AS column_name",
        "row_count - col AS null_count",
        "col AS non_null_count",
    )


def describe_columns(warehouse: Warehouse) -> DataFrame:
    """Return each catalog column's position, data type, maximum length and table row count."""

    def describe_table(name: str) -> DataFrame:
        columns_sql = ", ".join(
            f"({quote_sql_string(column.lower())}, {position}, {quote_sql_string(to_dataframe_type(dtype))},"
            f" int({get_max_length(dtype) or 'NULL'}))"
            for position, (column, dtype) in enumerate(
                warehouse.declared_columns(name).items(), 1
            )
        )
        row_count_df = warehouse.read(name).selectExpr("count(*) AS row_count")
        return row_count_df.selectExpr(
            f"{quote_sql_string(name)} AS table_name",
            f"inline(array({columns_sql})) AS (column_name, column_no, data_type, max_length)",
            "row_count",
        )

    return union_all(map(describe_table, _table_names(warehouse)))


def value_counts(warehouse: Warehouse) -> DataFrame:
    """Return each column's row count, non-null count and exact distinct count."""

    def unpivot_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        # Add a zero-weight row of nulls so an empty table's columns still appear in the result.
        placeholder_df = warehouse.spark.sql("SELECT 0 AS _weight")
        weighted_df = union_all([df.withColumn("_weight", F.lit(1)), placeholder_df])
        stack_args = ", ".join(
            f"{quote_sql_string(c.lower())}, string({quoted(c)})" for c in df.columns
        )
        return weighted_df.selectExpr(
            f"{quote_sql_string(name)} AS table_name",
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, value)",
            "_weight",
        )

    return (
        union_all(map(unpivot_table, _table_names(warehouse)))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("_weight").alias("row_count"),
            F.count("value").alias("non_null_count"),
            F.count_distinct("value").alias("distinct_count"),
        )
    )


def write_quality_report(
    warehouse: Warehouse, path: str, exempt_columns: Collection[str] = ()
) -> list[str]:
    """Write the count and null checks to a Markdown file, overwriting any existing report.

    Returns the failures to alert on: empty tables, and each ``table.column`` that is more than
    20% null and is not in ``exempt_columns``.
    """
    log.info("checking %s", warehouse.root)
    # Safe to collect: one row per catalog column, regardless of table size.
    column_stats = null_check(warehouse).collect()
    Location(warehouse.spark, path).write_text(render_report(column_stats))
    empty_tables = {row.table_name for row in column_stats if not row.passed}
    sparse_columns = {
        f"{row.table_name}.{row.column_name}"
        for row in column_stats
        if not row.within_threshold
    }
    return sorted(empty_tables | sparse_columns - set(exempt_columns))


def render_report(null_check_rows: Iterable[Row]) -> str:
    """Render the Markdown report, deriving row counts from the null and non-null counts."""
    column_stats = sorted(
        null_check_rows, key=lambda row: (row.table_name, row.column_name)
    )
    row_counts = {
        row.table_name: row.null_count + row.non_null_count for row in column_stats
    }
    lines = ["# Data Quality Report", *_COUNT_HEADING]
    lines += [
        _format_markdown_row(name, count, count != 0)
        for name, count in row_counts.items()
    ]
    lines += _NULL_HEADING
    lines += [
        _format_markdown_row(
            row.table_name,
            row.column_name,
            row.null_count,
            row.non_null_count,
            row.passed,
        )
        for row in column_stats
    ]
    return "".join(f"{line}\n" for line in lines)


def run_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and check that none of its tables is empty."""
    return count_check(create_scratch_star_schema(spark, data_dir))


def run_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and count the nulls in every column of every table."""
    return null_check(create_scratch_star_schema(spark, data_dir))


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, write its Markdown quality report, and return one row per line."""
    path = f"{scratch_path(spark, 'report')}/quality.md"
    write_quality_report(create_scratch_star_schema(spark, data_dir), path)
    report_df = spark.read.text(path, wholetext=True)
    lines_df = report_df.select(
        F.posexplode(F.split(F.rtrim("value", F.lit("\n")), "\n"))
    )
    return lines_df.selectExpr("pos + 1 AS line_no", "col AS line_text")


def _table_names(warehouse: Warehouse) -> list[str]:
    names = warehouse.table_names()
    if not names:
        raise LookupError(f"there are no tables under {warehouse.root}")
    return names


def _format_markdown_row(*cells: object) -> str:
    return "|" + "|".join(map(str, cells)) + "|"
