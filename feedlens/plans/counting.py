"""Scalable counting and sorting of document words and numeric column values.

:func:`feedlens.jobs.web_logs.count_words` reads text files and writes sorted (word,count) lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import words
from feedlens.operators.ranking import number_rows_with_duplicates
from feedlens.sources.tables import read_table


def _read_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events").select("value").dropna()


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return words.count_words(
        words.split_into_lines(read_table(spark, data_dir, "documents"))
    )


def word_count_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words in the documents by descending frequency."""
    return words.rank_words(word_count(spark, data_dir))


def doubled_values_sorted(
    spark: SparkSession, data_dir: str, threshold: float = 5
) -> DataFrame:
    """Double the event values and number those at or above ``threshold`` in descending order."""
    doubled = _read_event_values(spark, data_dir).select(
        (F.col("value") * 2).alias("doubled")
    )
    filtered = doubled.filter(F.col("doubled") >= threshold)
    return number_rows_with_duplicates(filtered, [F.desc("doubled")], "place").select(
        "place", "doubled"
    )


def event_value_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the count and sum of the numeric event values."""
    return _read_event_values(spark, data_dir).agg(
        F.count("*").alias("value_count"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
    )
