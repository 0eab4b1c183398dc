"""Shared test helpers."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.plans import definitions
from feedlens.plans.registry import QUERIES
from feedlens.settings import LINES_PER_BLOCK, MAX_BROADCAST_BYTES, ROWS_PER_SALT
from feedlens.sources.tables import SCHEMAS

# Simulate large inputs: disable broadcasts and treat keys with only a few rows as hot keys.
LARGE_SCALE_CONF = {
    MAX_BROADCAST_BYTES.key: "0",
    ROWS_PER_SALT.key: "3",
    LINES_PER_BLOCK.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

EXACT_QUERIES = [name for name in QUERIES if definitions.has_sql(name)]


@contextmanager
def with_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts and a DDL schema. Missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_line_rows(lines, file_id=1):
    """Convert text lines to ``(file_id, line_no, line)`` rows, numbered from 1."""
    return [(file_id, line_no, line) for line_no, line in enumerate(lines, start=1)]


def append_table_file(folder, table_name, table):
    """Append a Parquet file to the table ``table_name`` in a data directory."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_arriving")
    file_number = len(list(table_dir.iterdir()))
    (table_dir / "_arriving").rename(table_dir / f"{file_number}.parquet")


def write_data_dir(folder, **rows_by_table):
    """Write the given rows to a data directory and return its path. All other tables are empty."""
    for table_name, schema in SCHEMAS.items():
        append_table_file(
            folder,
            table_name,
            make_arrow_table(rows_by_table.get(table_name, []), schema),
        )
    return str(folder)


def evaluate_expression(spark, column_fn, values, value_type="string"):
    """Apply a Column-to-Column function to ``values`` and return the results in order."""
    df = make_df(spark, [(value,) for value in values], f"value {value_type}")
    return [
        value
        for (value,) in collect_rows(df.select(column_fn(df["value"])), ordered=True)
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(result, ordered=False):
    """Collect a DataFrame or Arrow table as tuples with UTC timestamps, sorting unless already ``ordered``."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )

    def floats_last_key(row):
        cell_keys = [
            (cell is None, repr(cell) if isinstance(cell, list) else cell)
            for cell in row
        ]
        is_float = [pa.types.is_floating(field.type) for field in table.schema]
        return [
            value
            for _, value in sorted(zip(is_float, cell_keys), key=lambda pair: pair[0])
        ]

    return rows if ordered else sorted(rows, key=floats_last_key)


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(data_dir, query_name):
    return collect_rows(run_sql(data_dir, definitions.build_sql(query_name)))


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference_sql(result, data_dir, query_name):
    """Assert that ``result`` has the same columns, types and rows as the reference SQL for ``query_name``."""
    actual = result.toArrow()
    expected = run_sql(data_dir, definitions.build_sql(query_name))
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            actual_field.name == expected_field.name
        ), f"{actual_field} != {expected_field}"
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} != {expected_field}"
    assert_same_rows(collect_rows(actual), collect_rows(expected))
