"""Parse raw JSON lines of article and video metadata into a catalogue and item features.

Input rows have ``feed`` and ``line`` columns. An item may have multiple lines, because lines are
resent and items are edited.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.evaluation import order_keys_for_sort, evaluate_once
from feedlens.functions.json_objects import parse_json_object
from feedlens.functions.text import is_non_empty

NEWS = "news"
VIDEO = "video"
ITEM_KEYS = ["feed", "newsid"]

TypesByFeed = Mapping[str, Sequence[str]]

# Feature types, named as they appear in profile entries. "from" is the publisher,
# categoryDfrom and categoryTag are feature crosses, and the rest are metadata array fields.
FEATURE_TYPES = {
    NEWS: ("category", "secondCate", "tag", "from", "categoryDfrom", "categoryTag"),
    VIDEO: ("tag", "outertag", "outercate", "from"),
}
TOPIC_TYPES = ("t64", "t128", "t256", "t512", "t1000")

_SCALAR_KEYS = {
    "id": "string",
    "title": "string",
    "from": "string",
    "publishTime": "bigint",
    "expire": "bigint",
    "timestamp": "bigint",
}
_CROSSED_KEYS = {
    "categoryDfrom": ("category", "from"),
    "categoryTag": ("category", "tag"),
}
_COMPLETE_ARTICLE_KEYS = ("category", "secondCate", "tag", *TOPIC_TYPES)
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000
# Bundles are delimited strings, since offsets and padding make nested arrays several times larger.
_LIST_END = "\x1e"
_VALUE_END = "\x1f"
_ESCAPE = "\x1b"
_ESCAPES = {_ESCAPE: f"{_ESCAPE}0", _LIST_END: f"{_ESCAPE}1", _VALUE_END: f"{_ESCAPE}2"}


def _parse_item_json(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add an ``item`` struct with the id and ``keys``; the parser skips all other keys."""
    schema = ", ".join(
        f"`{key}` {_SCALAR_KEYS.get(key, 'array<string>')}"
        for key in dict.fromkeys(["id", *keys])
    )
    return lines.withColumn(
        "item", evaluate_once(parse_json_object(F.col("line"), schema))
    )


def parse_valid_lines(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep JSON object lines with a non-empty id, adding ``newsid`` and one column per key."""
    return (
        _parse_item_json(lines, keys)
        .filter(is_non_empty(F.col("item.id")))
        .select("feed", "line", "item.*")
        .withColumnRenamed("id", "newsid")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`parse_valid_lines`, each with its ``reason``."""
    reason = F.when(F.col("item").isNull(), "malformed").otherwise("missing_id")
    return (
        _parse_item_json(lines, keys=())
        .filter(~is_non_empty(F.col("item.id")))
        .select(*lines.columns, reason.alias("reason"))
    )


def _cross_features(left: Column, right: Column) -> Column:
    return F.flatten(
        F.transform(
            left, lambda a: F.transform(right, lambda b: F.concat(a, F.lit("-"), b))
        )
    )


def _feature_list(feature_type: str) -> Column:
    """Return a line's features of one type, preserving order and duplicates, or null if absent."""
    publisher = F.trim("from")
    if feature_type == "from":
        return F.when(publisher.isNotNull(), F.array(publisher))
    if feature_type == "categoryDfrom":
        return F.when(
            publisher != "null",
            _cross_features(_feature_list("category"), F.array(publisher)),
        )
    if feature_type == "categoryTag":
        return _cross_features(_feature_list("category"), _feature_list("tag"))
    return F.array_compact(feature_type)


def _enumerate_feature_types(types_by_feed: TypesByFeed) -> list[tuple[str, str]]:
    """List all (feed, feature type) pairs. A pair's index is its ``type_no``."""
    return [(feed, name) for feed, names in types_by_feed.items() for name in names]


def with_type_names(
    rows: DataFrame, types_by_feed: TypesByFeed = FEATURE_TYPES
) -> DataFrame:
    """Replace ``type_no`` with the ``feed`` and ``feature_type`` it encodes."""
    feeds, names = map(list, zip(*_enumerate_feature_types(types_by_feed)))
    return rows.select(
        F.get(F.lit(feeds), "type_no").alias("feed"),
        F.get(F.lit(names), "type_no").alias("feature_type"),
        *[column for column in rows.columns if column != "type_no"],
    )


def _required_metadata_keys(types_by_feed: TypesByFeed) -> list[str]:
    """Return the metadata keys needed to build the given feature types."""
    names = [name for _, name in _enumerate_feature_types(types_by_feed)]
    return list(
        dict.fromkeys(key for name in names for key in _CROSSED_KEYS.get(name, [name]))
    )


def _with_feature_lists(lines: DataFrame, types_by_feed: TypesByFeed) -> DataFrame:
    """Parse valid lines and add ``lists``, an array of feature lists indexed by ``type_no``."""
    feature_types = _enumerate_feature_types(types_by_feed)
    feature_lists = F.array(
        *[
            F.when(F.col("feed") == feed, _feature_list(name))
            for feed, name in feature_types
        ]
    )
    feed_lines = lines.filter(F.col("feed").isin(*types_by_feed))
    return parse_valid_lines(
        feed_lines, _required_metadata_keys(types_by_feed)
    ).withColumn("lists", feature_lists)


def extract_item_features(
    lines: DataFrame, types_by_feed: TypesByFeed = FEATURE_TYPES
) -> DataFrame:
    """Count ``occurrences`` per item, ``feature_type`` and ``feature``.

    Identical lists are deduplicated per item, so resent lines have no effect. Every distinct
    version of an edited list is counted, as are duplicates within a list.
    """
    feature_counts = (
        _with_feature_lists(lines, types_by_feed)
        .select("newsid", F.posexplode("lists").alias("type_no", "features"))
        .filter(F.size("features") > 0)
        .distinct()
        .withColumn("feature", F.explode("features"))
        .groupBy("newsid", "type_no", "feature")
        .agg(F.count("*").alias("occurrences"))
    )
    decoded_counts = with_type_names(feature_counts, types_by_feed)
    return decoded_counts.select(*ITEM_KEYS, "feature_type", "feature", "occurrences")


def _escape(value: Column) -> Column:
    for char, escaped in _ESCAPES.items():
        value = F.replace(value, F.lit(char), F.lit(escaped))
    return value


def _unescape(value: Column) -> Column:
    unescaped = value
    for char, escaped in reversed(_ESCAPES.items()):
        unescaped = F.replace(unescaped, F.lit(escaped), F.lit(char))
    return F.when(value.contains(_ESCAPE), unescaped).otherwise(value)


def _serialize_lists(keys: Sequence[str]) -> Column:
    serialized_lists = [
        F.concat_ws(_VALUE_END, F.transform(_feature_list(key), _escape))
        for key in keys
    ]
    return F.concat_ws(_LIST_END, *serialized_lists)


def pack_features(
    lines: DataFrame, types_by_feed: TypesByFeed = FEATURE_TYPES
) -> DataFrame:
    """Pack the features of :func:`extract_item_features` into roughly one ``bundle`` per item.

    Joining logs to bundles shuffles one row per event instead of one per feature. Each distinct
    list is assigned to one of its source lines, so a bundle is bounded by the size of one line no
    matter how often the item is edited. A bundle contains that line's base lists and a bitmask of
    the types assigned to it. Feature crosses are built only on unpacking, to avoid shuffling them.
    """
    line_hash = F.xxhash64("line")
    type_no = F.col("slot") - 1
    list_hashes = F.transform(
        "lists", lambda features: F.when(F.size(features) > 0, F.xxhash64(features))
    )
    # Slot 0 holds the line's base lists. Each later slot holds one type's list hash, for deduplication.
    slots = F.posexplode(F.array_prepend(list_hashes, line_hash)).alias(
        "slot", "content"
    )
    base_lists = F.when(
        F.col("slot") == 0, _serialize_lists(_required_metadata_keys(types_by_feed))
    )
    type_bit = F.when(
        type_no >= 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), type_no)
    )
    non_null_base = F.any_value("base", ignoreNulls=True)
    bundle = F.concat(
        non_null_base, F.lit(_LIST_END), F.bit_or(type_bit).cast("string")
    )
    return (
        _with_feature_lists(lines, types_by_feed)
        .select("*", line_hash.alias("line_hash"))
        .select("*", slots)
        .filter(F.isnotnull("content"))
        .withColumn("base", base_lists)
        .groupBy(*order_keys_for_sort(ITEM_KEYS), "slot", "content")
        .agg(F.min("line_hash").alias("line_hash"), non_null_base.alias("base"))
        .groupBy("line_hash", *ITEM_KEYS)
        .agg(bundle.alias("bundle"))
        .filter(F.isnotnull("bundle"))
        .drop("line_hash")
    )


def unpack_features(
    rows: DataFrame, types_by_feed: TypesByFeed = FEATURE_TYPES
) -> DataFrame:
    """Explode ``bundle`` into ``type_no`` and ``feature``, with one row per occurrence.

    An integer is cheaper to group, sort and store than two strings, so defer
    :func:`with_type_names` until after those steps.
    """
    keys = _required_metadata_keys(types_by_feed)

    def build_type_spec(type_no: int, name: str) -> str:
        base_index, *cross_indices = map(keys.index, _CROSSED_KEYS.get(name, [name]))
        cross_index = cross_indices[0] if cross_indices else "int(null)"
        return f"named_struct('type_no', {type_no}, 'own', {base_index}, 'partner', {cross_index})"

    type_specs = [
        build_type_spec(i, name)
        for i, (_, name) in enumerate(_enumerate_feature_types(types_by_feed))
    ]
    left = _unescape(F.col("left"))
    right = _unescape(F.col("right"))
    feature = F.when(F.isnull("right"), left).otherwise(
        F.concat(left, F.lit("-"), right)
    )
    return (
        rows.withColumn("lists", evaluate_once(F.split("bundle", _LIST_END)))
        .selectExpr("*", f"inline(array({', '.join(type_specs)}))")
        .filter(F.getbit(F.get("lists", len(keys)).cast("bigint"), "type_no") == 1)
        .withColumn(
            "right", F.explode_outer(F.split(F.get("lists", "partner"), _VALUE_END))
        )
        .withColumn("left", F.explode(F.split(F.get("lists", "own"), _VALUE_END)))
        .select(*rows.drop("bundle").columns, "type_no", feature.alias("feature"))
    )


def get_latest_edits(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys`` from each item's latest line, with the item's line count as ``edit_count``.

    Lines without an edit timestamp rank lowest. Ties go to the lexicographically greatest line, so
    the result is deterministic.
    """
    return (
        parse_valid_lines(lines, ["timestamp", *keys])
        .groupBy(*order_keys_for_sort(ITEM_KEYS))
        .agg(
            F.max_by(F.struct(*keys), F.struct("timestamp", "line")).alias("newest"),
            F.count("*").alias("edit_count"),
        )
        .select(*ITEM_KEYS, "newest.*", "edit_count")
    )


def _millis_to_timestamp(millis: Column) -> Column:
    in_range = millis.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS)
    return F.timestamp_millis(F.when(in_range, millis))


def build_catalogue(lines: DataFrame) -> DataFrame:
    """Build a typed catalogue of each item's latest title, publisher, lists and validity period.

    Resent lines are deduplicated and do not count as edits.
    """
    keys = ["title", "from", "category", "tag", "publishTime", "expire"]
    return get_latest_edits(lines.select("feed", "line").distinct(), keys).select(
        *ITEM_KEYS,
        "title",
        F.col("from").alias("publisher"),
        "category",
        "tag",
        _millis_to_timestamp(F.col("publishTime")).alias("published_at"),
        _millis_to_timestamp(F.col("expire")).alias("expires_at"),
        "edit_count",
    )


def filter_complete_articles(lines: DataFrame) -> DataFrame:
    """Keep articles with a line whose category, subcategory, tag and topic lists are all non-empty."""
    is_complete = reduce(and_, [F.size(key) > 0 for key in _COMPLETE_ARTICLE_KEYS])
    return (
        parse_valid_lines(lines.filter(F.col("feed") == NEWS), _COMPLETE_ARTICLE_KEYS)
        .groupBy("newsid")
        .agg(
            F.count_if(is_complete).alias("full_lines"), F.count("*").alias("all_lines")
        )
        .filter(F.col("full_lines") > 0)
    )
