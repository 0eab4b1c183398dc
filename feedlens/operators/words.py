"""Word counts over texts and lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import lines_of, words_of
from feedlens.operators.ranking import number_rows


def split_into_lines(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per ``line``."""
    return texts.select(F.explode(lines_of(F.col("text"))).alias("line"))


def split_into_words(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per ``word``, preserving the other columns."""
    return lines.withColumn("word", F.explode(words_of(F.col("line")))).drop("line")


def count_words(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each word. For streaming input, these are running totals."""
    return (
        split_into_words(lines).groupBy("word").agg(F.count("*").alias("occurrences"))
    )


def rank_words(counts: DataFrame) -> DataFrame:
    """Add a 1-based ``word_rank`` by descending frequency, breaking ties lexicographically."""
    return number_rows(counts, [F.desc("occurrences"), "word"], "word_rank")


def format_word_counts(
    counts: DataFrame, most_frequent_first: bool = False
) -> DataFrame:
    """Format each count as a (word,count) ``line``, sorted by ascending frequency by default."""
    sort_order = F.desc("occurrences") if most_frequent_first else F.asc("occurrences")
    line = F.concat(
        F.lit("("), "word", F.lit(","), F.col("occurrences").cast("string"), F.lit(")")
    )
    return counts.orderBy(sort_order, "word").select(line.alias("line"))
