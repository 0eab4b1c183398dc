"""Jobs for a stored wide-column table: put, get, scan and list column families."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.filesystem import Folder
from feedlens.jobs.reports import Report
from feedlens.operators import cells
from feedlens.sources.tables import SCHEMAS
from feedlens.sources.text_files import split_list
from feedlens.sources.warehouse import write_table
from feedlens.stores import cell_table


def _read_cells(spark: SparkSession, table: str) -> DataFrame:
    Folder(spark, table).require_present()
    return cell_table(spark, table).read()


def put_cells(spark: SparkSession, puts: str, table: str) -> Report:
    """Upsert puts from Parquet files into the cell table, keeping the latest value per cell."""
    puts_df = spark.read.schema(SCHEMAS["cell_puts"]).parquet(*split_list(puts))
    return {"cells": cell_table(spark, table).merge(puts_df).count()}


def get_cells(spark: SparkSession, table: str, row_keys: str, output: str) -> Report:
    """Write all current cells for the given row keys to a Parquet table."""
    matched_df = cells.get_rows(_read_cells(spark, table), split_list(row_keys))
    return {"cells": write_table(matched_df, output).count()}


def scan_cells(
    spark: SparkSession,
    table: str,
    output: str,
    start: str | None = None,
    stop: str | None = None,
    up_to: str | None = None,
    families_below: str | None = None,
) -> Report:
    """Write current cells within the scan bounds (compared as UTF-8 bytes) to a Parquet table."""
    scan_filter = cells.build_scan_filter(start, stop, up_to, families_below)
    return {
        "cells": write_table(
            cells.scan(_read_cells(spark, table), scan_filter), output
        ).count()
    }


def list_cell_families(spark: SparkSession, table: str) -> Report:
    """List the table's column families with their row and cell counts."""
    families = cells.aggregate_family_stats(_read_cells(spark, table)).drop(
        "write_count"
    )
    return {"families": [family.asDict() for family in sorted(families.collect())]}
