"""Ingestion jobs for the catalogue, interaction history, broker topics and database tables."""

from datetime import UTC, datetime
from operator import itemgetter

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedlens.filesystem import Folder
from feedlens.functions.times import days_before, to_millis
from feedlens.jobs.reports import Report
from feedlens.operators import interactions, messages
from feedlens.sources.broker import read_messages
from feedlens.sources.database import Database
from feedlens.sources.stored_tables import list_superseded_parts
from feedlens.sources.text_files import read_event_log, read_metadata, split_list
from feedlens.sources.warehouse import write_table
from feedlens.stores import interaction_history, store_catalogue


def load_catalogue(
    spark: SparkSession, feed: str, metadata: str, output: str
) -> Report:
    """Parse JSON Lines metadata into a typed catalogue and quarantine rejected lines."""
    return store_catalogue(read_metadata(spark, metadata, feed), output).counts()


def merge_day_of_logs(
    spark: SparkSession, feed: str, pday: str, clicks: str, inviews: str, table: str
) -> Report:
    """Merge the JSON Lines logs received on one day into the interaction history table."""
    click_log = read_event_log(spark, clicks, feed).withColumn("pday", F.lit(pday))
    inview_log = read_event_log(spark, inviews, feed).withColumn("pday", F.lit(pday))
    daily_df = interactions.to_history_rows(click_log, inview_log)
    return {"interactions": interaction_history(spark, table).merge(daily_df).count()}


def list_superseded(spark: SparkSession, table: str) -> Report:
    """List a table's superseded directories, which a retention job can delete."""
    table_dir = Folder(spark, table)
    table_dir.require_present()
    partition_dirs = [
        table_dir.child(name)
        for name in table_dir.entry_names()
        if name.startswith("pday=")
    ]
    paths = [
        f"{folder.path}/{name}"
        for folder in [table_dir, *partition_dirs]
        for name in list_superseded_parts(folder)
    ]
    return {"superseded": sorted(paths)}


def extract_topics(
    spark: SparkSession,
    source: str,
    topics: str,
    days: int,
    output: str,
    as_of: datetime | None = None,
) -> Report:
    """Extract the last ``days`` days of the comma-separated ``topics`` to a Parquet table.

    The source is kafka://host:port or a Parquet archive. The report contains the time range and
    each partition's start offset.
    """
    Folder(spark, output).require_absent()
    as_of_ms = to_millis(as_of)
    start_ms = days_before(as_of_ms, days)
    messages_df = read_messages(spark, source, split_list(topics), start_ms)
    offsets = messages.first_offsets(messages_df, F.lit(start_ms))
    output_df = write_table(messages.filter_from_offsets(messages_df, offsets), output)
    return {
        "start": datetime.fromtimestamp(start_ms / 1000, UTC).isoformat(),
        "as_of": datetime.fromtimestamp(as_of_ms / 1000, UTC).isoformat(),
        "first_offsets": sorted(
            offsets.to_pylist(), key=itemgetter(*messages.PARTITION_KEYS)
        ),
        "messages": output_df.count(),
    }


def decode_events(
    spark: SparkSession, source: str, topics: str, output: str, strict: bool = False
) -> Report:
    """Decode JSON events from broker topics into a table. If strict, fail on a malformed event."""
    Folder(spark, output).require_absent()
    messages_df = read_messages(spark, source, split_list(topics))
    output_df = write_table(messages.decode_events(messages_df, strict=strict), output)
    return {
        "messages": output_df.count(),
        "malformed": output_df.filter("malformed").count(),
    }


def import_table(
    spark: SparkSession,
    database: Database,
    table: str,
    output: str,
    split_by: str | None = None,
) -> Report:
    """Copy a database table to Parquet using the schema reported by the database."""
    Folder(spark, output).require_absent()
    output_df = write_table(database.read(spark, table, split_by), output)
    return {"rows": output_df.count(), "schema": output_df.schema.toDDL()}
