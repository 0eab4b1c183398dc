"""Queries on article and video metadata."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.models import topics
from feedlens.operators import content
from feedlens.plans.inputs import read_metadata
from feedlens.stores import store_catalogue
from feedlens.workspace import scratch_path


def content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each item's features, including the category-publisher and category-tag crosses."""
    return content.extract_item_features(read_metadata(spark, data_dir))


def content_typed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the typed catalogue of latest item versions, writing it and rejects to ``output``."""
    load_result = store_catalogue(
        read_metadata(spark, data_dir), output or scratch_path(spark, "catalogue")
    )
    return load_result.accepted


def complete_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles whose metadata has all eight list features populated."""
    return content.filter_complete_articles(read_metadata(spark, data_dir))


def article_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer three topic IDs from titles and tags for each granularity an article is missing."""
    return topics.fill_missing_topics(read_metadata(spark, data_dir))
