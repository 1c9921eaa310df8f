"""A Spark database of Parquet tables with atomic commits.

Spark's built-in Parquet writers expose files one at a time during a commit and cannot distinguish
a retry from a new write. This module commits each write with a single directory rename::

    <root>/<table>/v00000002/_table.json      the table spec
    <root>/<table>/v00000002/<batch>/*.parquet

An append publishes a batch directory, which also serves as the batch's commit marker. Replacing a
table publishes the next version directory. Older versions are never deleted, so active readers
keep their snapshot. The file system must support atomic directory renames, as it must for
streaming checkpoints, and each table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.pruning import DAY_PARTITION_COLUMN, to_epoch_day
from playmart.schema import TableSpec, quoted, quote_sql_string, to_dataframe_type
from playmart.session import scratch_path
from playmart.sources.files import AuditHook, Location, sidecar_location

log = logging.getLogger(__name__)

_TABLE_SPEC_FILE = "_table.json"
_VIEW_SQL_FILE = "_view.sql"
# Holds the table ID, which is preserved across rewrites and changes when the table is recreated.
_IDENTITY_FILE = "_identity"
# Lists the batches that rewrites have compacted.
_ABSORBED = "_absorbed"


def new_batch_name() -> str:
    return f"batch-{uuid.uuid4().hex}"


class Warehouse:
    """The tables under ``root``, registered as one database in the session catalog.

    Opening a warehouse syncs the catalog with storage, so no metastore is needed. Reopen it to see
    commits from other processes. The ``audit`` hook runs on each batch after it is written and
    before it is published, and can abort the commit by raising.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        audit: AuditHook | None = None,
    ):
        if not Location(spark, root).renames_folders_atomically():
            raise NotADirectoryError(
                f"a warehouse needs atomic folder renames, which {root} lacks"
            )
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.database = (
            database or "mart_" + hashlib.sha1(self.root.path.encode()).hexdigest()[:16]
        )
        self.audit = audit or (lambda name, staging_dir: None)
        location = quote_sql_string(self.root.path)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {location}"
        )
        names = self.root.folder_names()
        for name in filter(self._version_names, names):
            self._catch_up(name)
        for name in names:
            if (self.root / name / _VIEW_SQL_FILE).exists():
                self._register_view(name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def records(self) -> Warehouse:
        """Return the warehouse for job metadata, which is hidden from readers and quality checks."""
        return Warehouse(self.spark, (self.root / "_records").path)

    @contextmanager
    def workshop(self) -> Iterator[Warehouse]:
        """Yield an empty, hidden staging warehouse inside this one and delete it on exit."""
        with self.root.temporary("_draft") as staging_dir:
            staging_warehouse = Warehouse(self.spark, staging_dir.path)
            try:
                yield staging_warehouse
            finally:
                self.spark.sql(
                    f"DROP DATABASE {quoted(staging_warehouse.database)} CASCADE"
                )

    def take_over(self, table: Table) -> None:
        """Atomically promote a table from a staging warehouse, replacing any of the same name."""
        name = table.spec.name
        (self.root / name).make_folder()
        table.location.move_to(self.root / name / self._next_version_name(name))
        self._register(table.spec, self.current_version(name))

    def qualified(self, name: str) -> str:
        """Return the database-qualified table name for use in Spark SQL."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def table_names(self) -> list[str]:
        """List this database's tables in the catalog, including those created externally."""
        table_rows = self.spark.sql(f"SHOW TABLES IN {quoted(self.database)}").collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def declared_columns(self, name: str) -> dict[str, str]:
        """Return a table's column names and declared types from the catalog."""
        schema_rows = self.spark.sql(f"DESCRIBE TABLE {self.qualified(name)}").collect()
        return {
            row.col_name: row.data_type
            for row in schema_rows[: len(self.read(name).columns)]
        }

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def has_table(self, name: str) -> bool:
        return (self.current_version(name) / _TABLE_SPEC_FILE).exists()

    def table(self, name: str) -> Table:
        if not self.has_table(name):
            raise LookupError(f"no table {name} is stored under {self.root}")
        spec_json = (self.current_version(name) / _TABLE_SPEC_FILE).read_text()
        return Table(self, TableSpec.from_json(spec_json))

    def ensure(self, spec: TableSpec) -> Table:
        """Return the table named by ``spec``, creating an empty one if it does not exist."""
        return self.table(spec.name) if self.has_table(spec.name) else self.create(spec)

    def create(
        self,
        spec: TableSpec,
        df: DataFrame | None = None,
        batch: str = "initial",
        table_id: str | None = None,
    ) -> Table:
        """Atomically create or replace a table, populating it from ``df`` if given.

        ``df`` may read from the table being replaced. Pass the existing ``table_id`` if the new
        version is the same logical table.
        """
        table = Table(self, spec)
        with self.new_version(spec, table_id) as staging_dir:
            if df is not None:
                table.write_files(df, staging_dir / _validate_batch_name(batch))
                self.audit(spec.name, staging_dir / batch)
        return table

    @contextmanager
    def new_version(
        self, spec: TableSpec, table_id: str | None = None
    ) -> Iterator[Location]:
        """Yield a staging directory for batches and publish it as the new table version on exit."""
        with (self.root / spec.name).publishing(
            self._next_version_name(spec.name)
        ) as staging_dir:
            (staging_dir / _TABLE_SPEC_FILE).write_text(spec.to_json())
            (staging_dir / _IDENTITY_FILE).write_text(
                uuid.uuid4().hex if table_id is None else table_id
            )
            yield staging_dir
        self._register(spec, self.current_version(spec.name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace table ``name`` from ``df`` and return the stored rows."""
        return self.create(TableSpec.like(name, df), df).read()

    def ensure_view(self, name: str, query: str) -> None:
        """Persist a view if it is missing. ``{database}`` in ``query`` expands to this database."""
        if not (self.root / name).exists():
            with self.root.publishing(name) as staging_dir:
                (staging_dir / _VIEW_SQL_FILE).write_text(query)
        self._register_view(name)

    def link(self, spec: TableSpec, path: str) -> None:
        """Register the Parquet files at ``path`` as an external table without copying them."""
        self._register(spec, Location(self.spark, path).absolute())

    def drop(self, name: str) -> None:
        """Drop a table if it exists, writing a version with no table spec as a tombstone."""
        if self.has_table(name):
            (self.root / name / self._next_version_name(name)).make_folder()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def current_version(self, name: str) -> Location:
        return self.root / name / max(self._version_names(name), default="v00000000")

    def unused_folders(self, name: str, grace_seconds: float = 0) -> list[Location]:
        """List a table's superseded versions and orphaned staging directories for external cleanup.

        Excludes any that were current or being written within the last ``grace_seconds``.
        """
        table_dir = self.root / name
        versions = self._version_names(name)
        staging_dirs = [
            child for child in table_dir.folder_names() if child.startswith("_draft")
        ]
        if versions:
            subdirs = (table_dir / versions[-1]).folder_names()
            staging_dirs += [
                f"{versions[-1]}/{child}"
                for child in subdirs
                if child.startswith("_draft")
            ]
        # A version is current until its successor is written, so use the successor's age.
        age_reference_dirs = {
            **dict(zip(versions, versions[1:])),
            **dict(zip(staging_dirs, staging_dirs)),
        }
        return [
            table_dir / unused_dir
            for unused_dir, reference_dir in age_reference_dirs.items()
            if not grace_seconds
            or (table_dir / reference_dir).age_seconds() >= grace_seconds
        ]

    def _version_names(self, name: str) -> list[str]:
        return [
            v for v in (self.root / name).folder_names() if re.fullmatch(r"v\d{8}", v)
        ]

    def _next_version_name(self, name: str) -> str:
        return f"v{max((int(v[1:]) for v in self._version_names(name)), default=0) + 1:08d}"

    def _catch_up(self, name: str) -> None:
        qualified_name = self.qualified(name)
        location = self.current_version(name)
        registered_version = self._registered_version(qualified_name)
        if not self.has_table(name):
            if registered_version:
                self.spark.sql(f"DROP TABLE {qualified_name}")
        elif registered_version == location.path:
            self.spark.catalog.refreshTable(qualified_name)
        else:
            self._register(self.table(name).spec, location)

    def _registered_version(self, qualified_name: str) -> str | None:
        if not self.spark.catalog.tableExists(qualified_name):
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        ).get("version")

    def _register(self, spec: TableSpec, location: Location) -> None:
        qualified_name = self.qualified(spec.name)
        quoted_path = quote_sql_string(location.path)
        columns_ddl = ", ".join(
            f"{quoted(column)} {data_type}"
            for column, data_type in spec.columns.items()
        )
        layout_ddl = "OPTIONS (recursiveFileLookup 'true')"
        if spec.partition_by:
            partition_columns = ", ".join(map(quoted, spec.partition_by))
            layout_ddl = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_columns})"
        if spec.distribute_by:
            layout_ddl += f" CLUSTERED BY ({quoted(spec.distribute_by)}) INTO {spec.slices:d} BUCKETS"
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({columns_ddl}) USING parquet {layout_ddl}"
            f" LOCATION {quoted_path} TBLPROPERTIES ('version' = {quoted_path})"
        )
        if spec.partition_by and location.folder_names():
            self.spark.catalog.recoverPartitions(qualified_name)

    def _register_view(self, name: str) -> None:
        query = (
            (self.root / name / _VIEW_SQL_FILE)
            .read_text()
            .replace("{database}", quoted(self.database))
        )
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} AS {query}")


class Table:
    """A table stored in a warehouse."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = warehouse.qualified(spec.name)

    @property
    def location(self) -> Location:
        return self.warehouse.current_version(self.spec.name)

    def read(self, batch: str = "", kept: str = "") -> DataFrame:
        """Read a snapshot of the table or a single batch. Later commits are not visible in it.

        ``kept`` is a DDL string listing undeclared columns that were written using ``keep``.
        """
        if (self.spec.partition_by or self.spec.distribute_by) and not (batch or kept):
            # The planner only sees partitioning and bucketing when reading through the catalog.
            return self.spark.table(self.name)
        schema = f"{self.spec.schema}, {kept}" if kept else self.spec.schema
        path = (self.location / batch).path
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)

    def read_without(self, batch: str) -> DataFrame:
        """Read all batches except ``batch``."""
        paths = [
            (self.location / other).path for other in self.batches() if other != batch
        ]
        return self.spark.read.schema(self.spec.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def identity(self) -> str:
        """Return the ID that distinguishes this table from earlier or later ones with its name."""
        return self._note(_IDENTITY_FILE)

    def batches(self) -> list[str]:
        return [
            name for name in self.location.folder_names() if not name.startswith("_")
        ]

    def commit_count(self) -> int:
        """Count committed batches, including compacted ones, so the count grows across rewrites."""
        return len(self.batches()) + len(self._note(_ABSORBED).split())

    def has_batch(self, batch: str) -> bool:
        return (
            self.location / _validate_batch_name(batch)
        ).exists() or batch in self._note(_ABSORBED).split()

    def attached(self, name: str, schema: str) -> DataFrame:
        """Read the sidecar dataset ``name`` from all committed batches."""
        sidecar_glob = sidecar_location(self.location / "[^_]*", name)
        paths = [sidecar_glob.path] if sidecar_glob.matches_any() else []
        return self.spark.read.schema(schema).parquet(*paths)

    def write_files(
        self,
        df: DataFrame,
        staging_dir: Location,
        keep: Sequence[str] = (),
        by_time: bool = False,
    ) -> None:
        """Write a batch's files, matching columns by name and filling missing ones with nulls."""
        if self.spec.partition_by:
            raise ValueError(f"{self.spec.name} is partitioned: use replace_partitions")
        df = self._conform(df, keep)
        if self.spec.dated_by:
            dated_df = df.withColumn(
                DAY_PARTITION_COLUMN, to_epoch_day(self.spec.dated_by)
            )
            partitioned_df = (
                dated_df
                if by_time
                else dated_df.hint("rebalance", DAY_PARTITION_COLUMN)
            )
            partitioned_df.write.partitionBy(DAY_PARTITION_COLUMN).parquet(
                staging_dir.path
            )
            return
        writer = df.write.format("parquet")
        if not self.spec.distribute_by:
            writer.save(staging_dir.path)
            return
        # Bucketed writes require a table. Use an external one, so dropping it preserves the files.
        temp_table = self.warehouse.qualified(f"draft_{uuid.uuid4().hex}")
        writer.bucketBy(self.spec.slices, self.spec.distribute_by)
        writer.saveAsTable(temp_table, path=staging_dir.path)
        self.spark.sql(f"DROP TABLE {temp_table}")

    @contextmanager
    def new_batch(self, batch: str) -> Iterator[Location]:
        """Yield a staging directory for a batch, then audit and commit it on exit."""
        with self.location.publishing(_validate_batch_name(batch)) as staging_dir:
            yield staging_dir
            self.warehouse.audit(self.spec.name, staging_dir)
        self.spark.catalog.refreshTable(self.name)

    def append(
        self,
        df: DataFrame,
        batch: str | None = None,
        keep: Sequence[str] = (),
        attach: Mapping[str, DataFrame] | None = None,
        by_time: bool = False,
    ) -> bool:
        """Atomically append ``df`` unless ``batch`` is already committed. Return True if written.

        ``keep`` lists undeclared metadata columns to store in the files, hidden from normal reads.
        ``attach`` provides sidecar datasets, such as rejected rows, to commit with the batch.
        Set ``by_time`` if ``df`` is already partitioned by time, to avoid a shuffle when writing to
        a ``dated_by`` table.
        """
        batch = batch or new_batch_name()
        if self.has_batch(batch):
            log.info("%s already holds %s", self.spec.name, batch)
            return False
        with self.new_batch(batch) as staging_dir:
            self.write_files(df, staging_dir, keep, by_time)
            for name, sidecar_df in (attach or {}).items():
                sidecar_df.write.parquet(sidecar_location(staging_dir, name).path)
        return True

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Atomically rewrite all batches as a single batch, applying ``transform`` to the rows.

        Metadata columns, sidecar datasets and the record of committed batches are preserved. With
        no ``transform``, this just compacts the small files produced by streaming writes.
        """
        if (
            self.warehouse.root
            / self.spec.name.removesuffix("_changes")
            / _VIEW_SQL_FILE
        ).exists():
            raise ValueError(
                f"{self.spec.name} belongs to a keyed table, which folds it itself"
            )
        batches = self.batches()
        batch_dirs = [self.location / batch for batch in batches]
        reader = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        df = (
            reader.parquet(self.location.path)
            if self.read().inputFiles()
            else self.read()
        )
        keep = [name for name in df.columns if name not in self.spec.columns]
        sidecar_names = {
            name
            for batch_dir in batch_dirs
            for name in sidecar_location(batch_dir, "").folder_names()
        }

        with self.warehouse.new_version(self.spec, self.identity()) as staging_dir:
            compacted_dir = staging_dir / new_batch_name()
            self.write_files(transform(df), compacted_dir, keep)
            for name in sidecar_names:
                sidecar_df = reader.parquet(
                    sidecar_location(self.location / "[^_]*", name).path
                )
                sidecar_df.write.parquet(sidecar_location(compacted_dir, name).path)
            (staging_dir / _ABSORBED).write_text(
                "\n".join([*self._note(_ABSORBED).split(), *batches])
            )
            self.warehouse.audit(self.spec.name, compacted_dir)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Requires a partitioned table."""
        if not self.spec.partition_by:
            raise ValueError(
                f"{self.spec.name} is stored in batches: use Warehouse.create"
            )
        df.select(*map(quoted, self.read().columns)).write.insertInto(
            self.name, overwrite=True
        )

    def _note(self, filename: str) -> str:
        metadata_file = self.location / filename
        return metadata_file.read_text() if metadata_file.exists() else ""

    def _conform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        unknown_columns = set(df.columns) - set(self.spec.columns) - set(keep)
        if unknown_columns:
            raise ValueError(
                f"{self.spec.name} has no columns {sorted(unknown_columns)}"
            )
        cast_exprs = [
            f"CAST({quoted(name) if name in df.columns else 'NULL'} AS {to_dataframe_type(data_type)})"
            f" AS {quoted(name)}"
            for name, data_type in self.spec.columns.items()
        ]
        return df.selectExpr(*cast_exprs, *map(quoted, keep))


def _validate_batch_name(batch: str) -> str:
    """Reject batch names that Spark's file listing would treat as hidden or as a glob pattern."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", batch):
        raise ValueError(
            f"a batch name takes letters, digits, '-' and '_', not {batch!r}"
        )
    return batch
