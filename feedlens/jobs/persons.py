"""Jobs that load space-separated member files into Parquet, the catalog or a database."""

from pyspark.sql import SparkSession

from feedlens.filesystem import Folder
from feedlens.jobs.reports import Report, count_with_examples
from feedlens.operators import persons
from feedlens.sources.database import Database
from feedlens.sources.text_files import read_lines, read_numbered_lines
from feedlens.sources.warehouse import write_table
from feedlens.stores import append_persons, export_persons


def load_members(spark: SparkSession, paths: str, output: str) -> Report:
    """Load member files into a typed Parquet table and report invalid lines."""
    Folder(spark, output).require_absent()
    lines = read_numbered_lines(spark, paths)
    return {
        "persons": write_table(persons.valid_persons(lines), output).count(),
        "invalid_lines": count_with_examples(persons.invalid_lines(lines)),
    }


def append_members(spark: SparkSession, paths: str, table: str = "person") -> Report:
    """Append member files to a catalog table, creating it if it does not exist."""
    return {"rows_in_table": append_persons(read_lines(spark, paths), table).count()}


def export_members(
    spark: SparkSession,
    paths: str,
    database: Database,
    table: str = "student",
    replace: bool = False,
) -> Report:
    """Export members, oldest first, to a database table that must be new unless replace is set."""
    lines = read_numbered_lines(spark, paths)
    export_persons(lines, database, table, replace)
    expected = persons.valid_persons(lines).count()
    actual = database.row_count(spark, table)
    if actual != expected:
        raise RuntimeError(
            f"{table} has {actual} rows instead of {expected}; replace it again"
        )
    return {
        "persons": expected,
        "invalid_lines": count_with_examples(persons.invalid_lines(lines)),
    }
