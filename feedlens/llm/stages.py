"""Corpus pipeline stages, each a function of (spark, docs, data_dir).

Each stage processes all input rows with the operator's production settings and reads any labels or
benchmark from the :mod:`tables` directory. All but the last preserve the input columns, including
any extra ones. Nulls, empty or long texts and empty tables are handled as each operator documents.
Stages that filter by id keep or drop all rows with the same id together, and keep rows with a null
id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import production
from feedlens.llm.decisions import exclude_doc_ids


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity model."""
    return production.train_toxicity_model(spark, docs, data_dir).keep_clean(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``. No rows are dropped."""
    fields = F.col("fields").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        fields = fields.withField("n_chars", F.length("text").cast("bigint"))
    cleaned = production.remove_common_lines(docs).select(fields.alias("row"))
    return cleaned.select(*[F.col("row")[name].alias(name) for name in docs.columns])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate group."""
    groups = production.find_simhash_groups(docs)
    return exclude_doc_ids(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item."""
    return exclude_doc_ids(
        docs,
        production.detect_contamination(spark, docs, data_dir).filter("contaminated"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the token ``ids`` and a digest of the decoded text."""
    return (
        production.load_tokenizer(spark)
        .round_trip(docs)
        .select(
            "doc_id",
            F.size("ids").cast("bigint").alias("n_tokens"),
            "ids",
            F.sha2("text", 256).alias("decoded_sha256"),
        )
    )
