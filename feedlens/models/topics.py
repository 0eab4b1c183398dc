"""Infer topic ids for articles that are missing them.

Most articles have topic ids at five granularities. The model uses these labels to learn the topic
distribution of each title word and tag, then predicts an article's missing granularities from its
own words and tags. Predictions reuse the existing topic ids, so the imputed articles can be
included in topic profiles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.affinity import score_sort_key
from feedlens.functions.text import ascii_lower
from feedlens.operators.content import NEWS, TOPIC_TYPES, get_latest_edits
from feedlens.operators.lookups import Lookup
from feedlens.operators.ranking import top_n_per_group
from feedlens.settings import SHUFFLE_PARTITIONS
from feedlens.workspace import materialize

_TERM_KEY = ["term", "topic_type"]
_TITLE_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Added to every article as a prior, so articles with no known terms get the most common topics.
_PRIOR_TERM = ""
# A term with this many topic co-occurrences gets half the full vote weight.
_VOTE_SMOOTHING_COUNT = 20


def extract_article_terms(
    metadata: DataFrame, topic_types: Sequence[str] = TOPIC_TYPES
) -> DataFrame:
    """Return the latest edit's ``terms`` and ``topic_ids`` per article and ``topic_type``."""

    def compact_or_empty(key: str) -> Column:
        return F.coalesce(F.array_compact(key), F.array())

    title = ascii_lower(F.coalesce("title", F.lit("")))
    words = F.regexp_extract_all(title, F.lit(_TITLE_WORD_PATTERN), 0)
    tags = F.transform(compact_or_empty("tag"), lambda tag: ascii_lower(F.trim(tag)))
    terms = F.array_distinct(F.concat(words, tags, F.array(F.lit(_PRIOR_TERM))))
    articles = get_latest_edits(
        metadata.filter(F.col("feed") == NEWS), ["title", "tag", *topic_types]
    )
    articles = articles.select(
        "newsid",
        terms.alias("terms"),
        *[compact_or_empty(name).alias(name) for name in topic_types]
    )
    return materialize(articles, "article-terms").unpivot(
        ["newsid", "terms"], list(topic_types), "topic_type", "topic_ids"
    )


def learn_topics(articles: DataFrame) -> DataFrame:
    """Count topic co-occurrences per ``topic_type`` and ``term``, collected in ``topics``.

    ``vote_per_sighting`` is the weight of one co-occurrence. Each row has at most one entry per
    topic, regardless of how many articles contain the term.
    """
    return (
        articles.withColumn("topic_id", F.explode(F.array_distinct("topic_ids")))
        .select("topic_type", "topic_id", F.explode("terms").alias("term"))
        .groupBy(*_TERM_KEY, "topic_id")
        .agg(F.count("*").alias("sightings"))
        .groupBy(*_TERM_KEY)
        .agg(
            F.collect_list(F.struct("topic_id", "sightings")).alias("topics"),
            (1 / (F.sum("sightings") + _VOTE_SMOOTHING_COUNT)).alias(
                "vote_per_sighting"
            ),
        )
    )


def assign_topics(
    articles: DataFrame, topic_votes: DataFrame, topics_per_type: int = 3
) -> DataFrame:
    """Return each article's top topics by ``topic_rank``, with vote share as ``probability``.

    Terms are partitioned by article before their topics are exploded, so the many votes of a
    frequent term are aggregated across the cluster without skew.
    """
    article_keys = ["newsid", "topic_type"]
    terms = articles.select(*article_keys, F.explode("terms").alias("term"))
    total_votes = F.sum("votes").over(Window.partitionBy(*article_keys))
    probabilities = (
        Lookup(topic_votes, _TERM_KEY, "topic-votes")
        .join_partitioned(
            terms, SHUFFLE_PARTITIONS.value(articles.sparkSession), by=article_keys
        )
        .select(*article_keys, "vote_per_sighting", F.inline("topics"))
        .groupBy(*article_keys, "topic_id")
        .agg(F.sum(F.col("sightings") * F.col("vote_per_sighting")).alias("votes"))
        .withColumn("probability", F.col("votes") / total_votes)
    )
    sort_order = [score_sort_key(F.col("probability")).desc(), "topic_id"]
    ranked = top_n_per_group(
        probabilities, article_keys, sort_order, topics_per_type, "topic_rank"
    )
    return ranked.select(*article_keys, "topic_rank", "topic_id", "probability")


def fill_missing_topics(metadata: DataFrame) -> DataFrame:
    """Train on all articles and predict topics for each article's missing granularities."""
    articles = extract_article_terms(metadata)
    return assign_topics(
        articles.filter(F.size("topic_ids") == 0), learn_topics(articles)
    )
