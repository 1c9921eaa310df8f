"""Merge-on-read keyed tables, where upsert cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.pruning import prefilter_by_keys
from playmart.schema import TableSpec, quoted
from playmart.sources.warehouse import Warehouse, new_batch_name

DELETED = "_deleted"
_SEQUENCE = "_sequence"


class KeyedTable:
    """A table stored as the changelog ``<name>_changes`` and exposed as the view ``<name>``.

    Each upsert atomically appends one batch, so an interruption never leaves a partial update.
    Reads return the latest row per key. Once ``fold_after`` batches accumulate, they are compacted
    into one, which bounds both the versions per key and the read cost.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        spec: TableSpec,
        key: Sequence[str],
        fold_after: int = 32,
    ):
        self.spec = spec
        self.key = list(key)
        self.fold_after = fold_after
        columns = {**spec.columns, _SEQUENCE: "int", DELETED: "boolean"}
        self.changes = warehouse.ensure(
            replace(spec, name=f"{spec.name}_changes", columns=columns)
        )
        warehouse.ensure_view(
            spec.name,
            f"""SELECT {", ".join(map(quoted, spec.columns))}
                FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(map(quoted, key))}
                                                   ORDER BY {_SEQUENCE} DESC) AS _age
                      FROM {{database}}.{quoted(self.changes.spec.name)})
                WHERE _age = 1 AND NOT {DELETED}""",
        )

    def identity(self) -> str:
        return self.changes.identity()

    def has_batch(self, batch_name: str) -> bool:
        return self.changes.has_batch(batch_name)

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return a snapshot of the current rows.

        ``where`` is applied to the changelog to allow predicate pushdown. If it matches a row, it
        must also match every later version of that key. ``among`` provides values of some key
        columns for best-effort pruning, so non-matching rows may still be returned.
        """
        changes_df = self.changes.read()
        if where is not None:
            changes_df = changes_df.filter(where)
        if among is not None:
            changes_df = prefilter_by_keys(changes_df, among)
        return self._latest(changes_df).select(*self.spec.columns)

    def read_with_change(self) -> DataFrame:
        """Return the current rows, with their change type from the last upsert in ``change``."""
        change_type = (
            F.when(F.col(_SEQUENCE) < len(self.changes.batches()) - 1, "unchanged")
            .when(F.col("_was_absent"), "inserted")
            .otherwise("updated")
        )
        return self._latest(self.changes.read()).select(
            *self.spec.columns, change_type.alias("change")
        )

    def upsert(self, updates_df: DataFrame, batch_name: str | None = None) -> bool:
        """Upsert ``updates_df``, which must have one row per key. ``_deleted`` marks a tombstone.

        Does nothing and returns False if ``batch_name`` was committed since the last compaction.
        This always covers the latest batch, which is the one replayed after a restart.
        """
        batch_name = batch_name or new_batch_name()
        committed_batches = self.changes.batches()
        if batch_name in committed_batches:
            return False
        if len(committed_batches) >= self.fold_after:
            compacted_df = _with_change_metadata(self.read(), 0)
            self.changes.warehouse.create(
                self.changes.spec, compacted_df, "folded", self.identity()
            )
            committed_batches = self.changes.batches()
        return self.changes.append(
            _with_change_metadata(updates_df, len(committed_batches)), batch_name
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        if len(self.changes.batches()) <= 1:
            return changes_df.withColumn("_was_absent", F.lit(True)).filter(
                ~F.col(DELETED)
            )
        version_window = Window.partitionBy(*self.key).orderBy(F.desc(_SEQUENCE))
        return changes_df.withColumns(
            {
                "_age": F.row_number().over(version_window),
                "_was_absent": F.lead(DELETED, 1, True).over(version_window),
            }
        ).filter((F.col("_age") == 1) & ~F.col(DELETED))


def _with_change_metadata(df: DataFrame, sequence: int) -> DataFrame:
    is_deleted = F.col(DELETED) if DELETED in df.columns else F.lit(False)
    return df.withColumns({_SEQUENCE: F.lit(sequence), DELETED: is_deleted})
