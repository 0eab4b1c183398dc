"""Helpers for joining an operator's results back to its input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.operators.lookups import Lookup

# Join key for matching results to their documents. Duplicate rows share a key, while different
# texts with the same id do not.
TEXT_KEY = ["doc_id", "text_hash"]


def with_text_key(documents_df: DataFrame) -> DataFrame:
    """Select :data:`TEXT_KEY`, ``text`` (null as empty) and a ``fields`` struct of other columns."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents_df.select(
        F.col("doc_id").cast("bigint"),
        F.hash(text).alias("text_hash"),
        text.alias("text"),
        F.struct("*").dropFields("text").alias("fields"),
    )


def exclude_doc_ids(documents_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected_df``, preserving all columns."""
    rejected_lookup = Lookup(rejected_df.select("doc_id"), ["doc_id"], "rejected-ids")
    keyed_df = documents_df.select("doc_id", F.struct("*").alias("row"))
    return rejected_lookup.join(
        keyed_df, spread_by=["row.text"], how="left_anti"
    ).select("row.*")
