"""Run NumPy code over text columns on executors, in batches of about a megabyte of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_BATCH_BYTES = 2**19
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Texts = list[str]


def annotate(
    df: DataFrame, schema: str, annotate_fn: Callable[..., Sequence], *columns: str
) -> DataFrame:
    """Add the columns in ``schema`` to ``df`` by applying ``annotate_fn`` to the text ``columns``.

    ``annotate_fn`` receives one list of strings per input column and returns one sequence per
    field of ``schema``.
    """
    output_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _decoded(batch.flatten() for batch in batches):
            yield _to_struct_array(annotate_fn(*texts), arrow_type)

    result = F.arrow_udf(process_batches, output_type)(
        F.struct(*_prepare_binary_columns(df, columns))
    )
    # Filters are not pushed down past a generator, so they cannot cause repeated UDF evaluation.
    return df.select(*columns_except(df, *output_type.names), F.inline(F.array(result)))


def aggregate_partitions(
    df: DataFrame,
    schema: str,
    aggregate_fn: Callable[[Iterator[list[Texts]]], Iterator],
    *columns: str,
) -> DataFrame:
    """Apply ``aggregate_fn`` to each partition's text batches. It must yield columnar batches."""
    arrow_type = to_arrow_type(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values in aggregate_fn(_decoded(batch.columns for batch in batches)):
            yield pa.RecordBatch.from_struct_array(_to_struct_array(values, arrow_type))

    return df.select(_prepare_binary_columns(df, columns)).mapInArrow(
        process_batches, schema
    )


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns not in ``excluded``, quoting names to handle special characters."""
    remaining_names = [name for name in df.columns if name.lower() not in excluded]
    return [F.col("`" + name.replace("`", "``") + "`") for name in remaining_names]


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    sizes = sizes if isinstance(sizes, np.ndarray) else np.fromiter(sizes, np.int64)
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one list per input array."""
    return pa.ListArray.from_arrays(
        sizes_to_offsets(map(len, arrays)), np.concatenate(arrays)
    )


def _prepare_binary_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Cast text columns to binary and set the session's Arrow batch limit to 8 MB if unset."""
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    texts = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns)
    return [
        text.cast("binary").alias(f"text{index}") for index, text in enumerate(texts)
    ]


def _decoded(batches: Iterable[Sequence[pa.Array]]) -> Iterator[list[Texts]]:
    for columns in batches:
        sizes = sum(pc.binary_length(column).to_numpy() for column in columns)
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _BATCH_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(sizes)]):
            yield [
                [
                    text.decode(errors="replace")
                    for text in column[start:end].to_pylist()
                ]
                for column in columns
            ]


def _to_struct_array(values: Sequence, struct_type: pa.StructType) -> pa.StructArray:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(values, struct_type, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))
