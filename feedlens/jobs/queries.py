"""Run any registered query, including model queries, as a job."""

import inspect
from datetime import datetime
from typing import Literal

from pyspark.sql import SparkSession

from feedlens.filesystem import Folder
from feedlens.functions.times import to_millis
from feedlens.jobs.reports import Report
from feedlens.plans.registry import QUERIES
from feedlens.sources.warehouse import write_table

QueryName = Literal[*QUERIES]


def run_query(
    spark: SparkSession,
    query: QueryName,
    data_dir: str,
    output: str,
    as_of: datetime | None = None,
    parameters: dict | None = None,
) -> Report:
    """Run a registered query on a directory of Parquet tables and write the result as Parquet."""
    Folder(spark, output).require_absent()
    query_fn = QUERIES[query]
    kwargs = dict(parameters or {})
    _session, _data_dir, *valid_params = inspect.signature(query_fn).parameters
    if unknown_params := sorted(set(kwargs) - set(valid_params)):
        raise ValueError(
            f"{query} has the parameters {valid_params}, but not {unknown_params}"
        )
    if "as_of_ms" in valid_params:
        kwargs.setdefault("as_of_ms", to_millis(as_of))
    elif as_of:
        raise ValueError(f"{query} does not depend on an as-of time")
    result_df = write_table(query_fn(spark, data_dir, **kwargs), output)
    return kwargs | {"rows": result_df.count(), "schema": result_df.schema.toDDL()}
