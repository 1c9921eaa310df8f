"""Quality gate: replace the live tables only if the new ones pass row count and null checks."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.plans.pipeline import Delivery, create_scratch_staging, full_refresh
from playmart.plans.star import load_star_schema
from playmart.quality.tables import count_check, null_check
from playmart.schema import WAREHOUSE_TABLES, TableSpec
from playmart.session import materialize
from playmart.sources.warehouse import Table, Warehouse, new_batch_name

# Most artists have no coordinates, so nulls in these columns should not block a delivery.
COORDINATE_COLUMNS = (
    "song_data.artist_latitude",
    "song_data.artist_longitude",
    "dim_artists.latitude",
    "dim_artists.longitude",
)

_GATE_RESULTS = TableSpec(
    "gate_verdicts",
    {
        "run_no": "int",
        "table_name": "string",
        "candidate_rows": "bigint",
        "failing_columns": "string",
        "passed": "boolean",
    },
)


class QualityGateError(ValueError):
    """Raised when a candidate table fails its quality checks. The live tables are left unchanged."""


def gated_refresh(
    warehouse: Warehouse,
    delivery: Delivery,
    max_null_share: float = 0.2,
    exempt: Collection[str] = (),
    strict: bool = False,
    slices: int | None = None,
) -> None:
    """Rebuild all seven tables from a delivery using the write-audit-publish pattern.

    A table fails if it is empty or a column's null fraction exceeds ``max_null_share``, unless the
    column is listed in ``exempt`` as ``table.column``. Check results are always stored, and any
    failure raises ``QualityGateError``. The validated files are moved into place one table at a time.
    """
    results_table = gate_verdicts(warehouse)
    batch = new_batch_name()
    with warehouse.workshop() as candidates:
        full_refresh(candidates, delivery, strict=strict, slices=slices)
        results_df = _evaluate_quality_checks(
            null_check(candidates), Fraction(str(max_null_share)), exempt
        )
        results_table.append(
            results_df.withColumn("run_no", F.lit(len(results_table.batches()) + 1)),
            batch,
        )
        if (
            failures := results_table.read(batch)
            .filter("NOT passed")
            .orderBy("table_name")
            .collect()
        ):
            reasons = (
                f"{row.table_name} ({row.failing_columns or 'empty'})"
                for row in failures
            )
            raise QualityGateError(
                f"the live tables stay, as these failed: {', '.join(reasons)}"
            )
        for spec in WAREHOUSE_TABLES:
            warehouse.take_over(candidates.table(spec.name))


def gate_verdicts(warehouse: Warehouse) -> Table:
    """Return the quality gate results table, with one row per run and checked table."""
    return warehouse.records().ensure(_GATE_RESULTS)


def run_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate with no exemptions, then with coordinates exempt, and report both runs."""
    warehouse = create_scratch_staging(spark, data_dir)
    delivery = Delivery.archived(spark, data_dir)
    load_star_schema(warehouse)
    run_results = []
    for run_no, exempt in enumerate([(), COORDINATE_COLUMNS], start=1):
        published = False
        with suppress(QualityGateError):
            gated_refresh(warehouse, delivery, exempt=exempt)
            published = True
        live_counts = count_check(warehouse).selectExpr(
            f"{run_no} AS run_no",
            "table_name",
            f"{published} AS published",
            "row_count AS live_rows",
        )
        run_results.append(materialize(live_counts, "live-rows"))
    return (
        gate_verdicts(warehouse)
        .read()
        .join(union_all(run_results), ["run_no", "table_name"])
    )


def _evaluate_quality_checks(
    null_counts: DataFrame, threshold: Fraction, exempt: Collection[str]
) -> DataFrame:
    row_count = F.col("null_count") + F.col("non_null_count")
    exceeds_threshold = (
        F.col("null_count") * threshold.denominator > row_count * threshold.numerator
    )
    is_failing = exceeds_threshold & ~F.concat_ws(
        ".", "table_name", "column_name"
    ).isin(list(exempt))
    failing_columns = F.array_join(
        F.sort_array(F.collect_list(F.when(is_failing, F.col("column_name")))), ","
    )
    return (
        null_counts.groupBy("table_name")
        .agg(
            F.max(row_count).alias("candidate_rows"),
            failing_columns.alias("failing_columns"),
        )
        .withColumn("passed", F.expr("candidate_rows > 0 AND failing_columns = ''"))
    )
