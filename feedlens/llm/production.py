"""Production settings for the operators shared by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.llm.bpe import BpeTokenizer
from feedlens.llm.decontamination import find_contamination
from feedlens.llm.line_dedup import drop_common_lines
from feedlens.llm.simhash import find_near_duplicate_texts
from feedlens.llm.tables import read_table
from feedlens.llm.toxicity import ToxicityModel, fit_toxicity

TOKENIZER_FILE = "word_bpe_49k.json"


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a three-grade model: clean, plus the toxic examples split in half by severity."""
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("toxic", "grade")
    return fit_toxicity(
        documents, labels, examples_per_grade=5000, split_top_grade=True
    )


def remove_common_lines(documents: DataFrame) -> DataFrame:
    """Remove all occurrences of lines that appear in ten or more documents."""
    return drop_common_lines(documents, min_documents=10, keep_first=False)


def find_simhash_groups(documents: DataFrame) -> DataFrame:
    """Group near-duplicates by SimHash of four-word shingles, within a Hamming distance of four."""
    return find_near_duplicate_texts(documents, shingle_words=4, max_distance=4)


def detect_contamination(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Flag documents matching at least 25% and 10 tokens of a benchmark item, in runs of 4 or more.

    The coverage threshold is low because line deduplication may already have removed the inner
    lines of a quoted item.
    """
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        documents, benchmark, min_match=4, min_coverage=0.25, min_tokens=10
    )


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BpeTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR env variable."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BpeTokenizer(spark, os.path.join(directory, TOKENIZER_FILE))
