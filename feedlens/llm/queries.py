"""Queries that run each corpus operator with production settings on a :mod:`tables` directory.

Texts and token ids are reported as SHA-256 digests, so that runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import production
from feedlens.llm.embedding_dedup import find_near_duplicate_vectors
from feedlens.llm.quality import score_quality
from feedlens.llm.secret_scan import PATTERNS, find_secrets
from feedlens.llm.substring_dedup import drop_repeated_passages
from feedlens.llm.tables import read_embeddings, read_table
from feedlens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
QUALITY_FOLDS = 5
GOOD_QUALITY_THRESHOLD = 0.3


def _digest(text: Column | str, name: str) -> Column:
    return F.sha2(text, 256).alias(name)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and duplicate group at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        read_embeddings(spark, data_dir), min_cosine=0.95
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more documents and return per-document counts and a digest."""
    cleaned = production.remove_common_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _digest("text", "kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return (
        production.load_tokenizer(spark, tokenizer_dir)
        .round_trip(documents)
        .select(
            "doc_id",
            F.size("ids").cast("bigint").alias("n_tokens"),
            _digest(
                F.array_join(F.col("ids").cast("array<string>"), " "), "ids_sha256"
            ),
            _digest("text", "decoded_sha256"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule, if any."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of fixed-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        _digest(format_spans(filter_spans(*PATTERNS)), "base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return per-document counts and a digest."""
    cleaned = drop_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _digest("text", "kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out labels for 20% of ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % QUALITY_FOLDS == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = score_quality(
        read_table(spark, data_dir, "documents"),
        labels.withColumnRenamed("quality", "label"),
    )
    predicted = (F.col("score") >= GOOD_QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 2) and whether it is rejected as toxic."""
    documents = read_table(spark, data_dir, "documents")
    return production.train_toxicity_model(spark, documents, data_dir).grade(documents)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document leaks a benchmark item, and the item with highest coverage."""
    return production.detect_contamination(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = production.find_simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
