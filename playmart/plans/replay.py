"""Load event lines with file and line number lineage, and replay corrections of rejected lines.

A replay is a single commit to the staging table, containing the corrected rows and the validation
result of every attempted correction. The quarantine is the set of rejected lines minus those that
were successfully corrected, so a line is always either staged or quarantined, never both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.frames import union_all
from playmart.operators.ranking import first_per_group
from playmart.operators.skew import salted_join
from playmart.plans.parsing import select_valid_rows, parse_events
from playmart.schema import EVENT_LINES, LOG_DATA, MENDED_LINES
from playmart.session import materialize
from playmart.sources.files import write_with_rejects
from playmart.sources.mapping import KeyMapping
from playmart.sources.tables import read_event_lines, read_event_mapping, read_table
from playmart.sources.warehouse import Table, Warehouse, new_batch_name

_LINE_KEY = ["file_path", "line_no"]
_LINEAGE_SCHEMA = "file_path string, line_no bigint, mend_id bigint"
_VALIDATION_SCHEMA = (
    f"{EVENT_LINES.schema}, mend_id bigint, reason string, column_name string"
)


def load_lines_with_lineage(
    table: Table, lines: DataFrame, mapping: KeyMapping, batch: str | None = None
) -> None:
    """Append valid lines to a staging table and quarantine the rest, keeping lineage for both."""
    is_invalid = F.col("reason").isNotNull()
    parsed = parse_events(lines, mapping, keep=[*_LINE_KEY, "line_text"]).withColumns(
        {
            "line_text": F.when(is_invalid, F.make_valid_utf8("line_text")),
            "rejected": is_invalid,
        }
    )
    with table.new_batch(batch or new_batch_name()) as pending_batch:
        write_with_rejects(parsed, pending_batch, "parquet")


def refused_lines(table: Table) -> DataFrame:
    """Return quarantined lines that have lineage, with their latest attempt's text and error."""
    rejects = table.attached("rejects", _VALIDATION_SCHEMA).filter(
        "file_path IS NOT NULL"
    )
    attempts = rejects.union(table.attached("mends", _VALIDATION_SCHEMA))
    return first_per_group(
        attempts, _LINE_KEY, [F.isnotnull("reason"), F.desc("mend_id")]
    ).filter("reason IS NOT NULL")


def replay_quarantine(
    table: Table, corrections: DataFrame, mapping: KeyMapping
) -> None:
    """Move quarantined lines to staging, using the first valid correction of each.

    A correction supplies a replacement ``line_text``, and optionally a ``new_file_name``, for one
    ``file_path`` and ``line_no``. Corrections of lines that are not in quarantine are ignored, so
    reruns are idempotent.
    """
    quarantined_keys = materialize(
        refused_lines(table).select(*_LINE_KEY), "quarantine"
    )
    unprocessed = corrections.join(
        table.attached("mends", _VALIDATION_SCHEMA), [*_LINE_KEY, "mend_id"], "anti"
    )
    candidates = salted_join(
        unprocessed, quarantined_keys, _LINE_KEY, "semi", costly_left=True
    )
    parsed = materialize(
        parse_events(candidates, mapping, [*_LINE_KEY, "mend_id", "line_text"]), "mends"
    )
    if parsed.isEmpty():
        return
    corrected = first_per_group(
        select_valid_rows(parsed).drop("line_text"), _LINE_KEY, ["mend_id"]
    )
    validation_results = parsed.drop(*LOG_DATA.columns)
    lineage_columns = [
        name for name in [*_LINE_KEY, "mend_id"] if name not in table.spec.columns
    ]
    table.append(corrected, keep=lineage_columns, attach={"mends": validation_results})


def get_line_outcomes(table: Table) -> DataFrame:
    """Return each line that has lineage, labelled ``loaded``, ``replayed`` or ``quarantined``."""
    reader = table.spark.read.schema(f"{_LINEAGE_SCHEMA}, {LOG_DATA.schema}")
    staged = reader.parquet(table.location.path, recursiveFileLookup=True).selectExpr(
        "*", "IF(mend_id IS NULL, 'loaded', 'replayed') AS outcome"
    )
    quarantined = refused_lines(table).withColumn("outcome", F.lit("quarantined"))
    return union_all([staged.filter("file_path IS NOT NULL"), quarantined]).select(
        *_LINE_KEY, "outcome", "mend_id", "reason", *LOG_DATA.columns
    )


def run_replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered lines, replay the corrections twice, and report each line's outcome."""
    table = Warehouse.scratch(spark).create(LOG_DATA)
    mapping = read_event_mapping(spark, data_dir)
    load_lines_with_lineage(table, read_event_lines(spark, data_dir), mapping)
    for _ in range(2):
        replay_quarantine(table, read_table(spark, data_dir, MENDED_LINES), mapping)
    return get_line_outcomes(table)
