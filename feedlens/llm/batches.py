"""Helpers for running NumPy code on Arrow batches sized to fit in executor memory."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Equal-length lists or arrays, in output schema order.
Columns = Iterable

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Tokenizing and hashing a text uses roughly 30 times its size in memory.
_BATCH_BYTES = 1024 * 1024
_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])


def configure_workers(spark: SparkSession) -> None:
    """Set the Arrow batch size limit if unset, and add this package to local workers' PYTHONPATH."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    sc = spark.sparkContext
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and _PACKAGE_PARENT not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_PARENT])


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields columns matching ``schema``."""
    configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(
                dict(zip(arrow_schema.names, columns)), arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch independently using :func:`map_partitions`."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples of Python values from the given columns."""
    return zip(*(batch[column].to_pylist() for column in columns))


def rows_to_columns(rows: list[tuple], n_columns: int) -> Columns:
    """Transpose rows into columns, returning ``n_columns`` empty columns for empty input."""
    return zip(*rows) if rows else [[]] * n_columns


def sum_over_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum per-batch arrays of a fixed ``shape``, pre-aggregating each partition before shuffling."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(sums)
        yield nonzero_indices, sums[nonzero_indices]

    partial_sums_df = map_partitions(df, sum_partition, "cell bigint, value double")
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a float64 matrix."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")


def select_id_and_bytes(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and :func:`text_bytes` to avoid collisions with output columns."""
    return documents_df.select(F.col("doc_id").cast("bigint"), text_bytes())


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode a :func:`text_bytes` column to strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]
