"""Removal of lines that many documents share, such as menus, footers and licence notes.

Only hashes of lines are sorted, and the verdicts come back as one run-length encoded bitmap per
document. Every step is a built-in expression.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.evaluation import evaluate_once
from feedlens.functions.text import ascii_lower
from feedlens.llm.decisions import TEXT_KEY, with_text_key
from feedlens.operators.lookups import Lookup
from feedlens.workspace import materialize, materialize_with_cleanup

_WHITESPACE = " \t\n\x0b\x0c\r"
# Two halves of 64 bits, as one would collide among the lines of a large corpus.
_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_lines(documents: DataFrame) -> DataFrame:
    """The hash and ``position`` of every line whose key is not empty."""
    key = ascii_lower(F.col("stripped"))
    return (
        with_text_key(documents)
        .filter(F.col("doc_id").isNotNull())
        .select(*TEXT_KEY, F.posexplode(_split_lines()).alias("position", "line"))
        .withColumn("stripped", evaluate_once(F.btrim("line", F.lit(_WHITESPACE))))
        .filter(F.col("stripped") != "")
        .select(
            F.xxhash64(key).alias("hash_high"),
            F.xxhash64(F.lit(1), key).alias("hash_low"),
            *TEXT_KEY,
            "position",
        )
    )


def _sort_occurrences(hashes: DataFrame) -> DataFrame:
    """Sort by hash, document and position, and mark each hash's first line in each document.

    The ranges are cut by hash and document, so that a very common line spans many tasks.
    """
    in_document = Window.partitionBy(*_LINE_HASH_COLUMNS, "doc_id").orderBy("position")
    return (
        hashes.repartitionByRange(*_LINE_HASH_COLUMNS, "doc_id")
        .sortWithinPartitions(*_LINE_HASH_COLUMNS, "doc_id", "position")
        .withColumn("is_first", F.row_number().over(in_document) == 1)
    )


def _run_length_encode(dropped: Column) -> Column:
    """Sorted positions as runs: ``kept`` set bits from ``start``, then ``dropped`` clear bits."""
    firsts = F.filter(
        dropped, lambda at, index: ~F.get(dropped, index - 1).eqNullSafe(at - 1)
    )
    lasts = F.filter(
        dropped, lambda at, index: ~F.get(dropped, index + 1).eqNullSafe(at + 1)
    )
    starts = F.array_prepend(F.transform(lasts, lambda last: last + 1), 0)
    bounds = F.arrays_zip(
        starts.alias("start"), firsts.alias("first"), lasts.alias("last")
    )
    return F.transform(
        F.filter(bounds, lambda run: run["first"].isNotNull()),
        lambda run: F.struct(
            run["start"].alias("start"),
            (run["first"] - run["start"]).alias("kept"),
            (run["last"] - run["first"] + 1).alias("dropped"),
        ),
    )


def build_keep_bitmaps(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``keep_runs`` of every document that loses a line.

    ``keep_runs`` has a bit per line, stored as runs (``start``, ``kept``, ``dropped``); all lines
    after the last run stay. See :func:`drop_common_lines` for the rule.
    """

    def build() -> DataFrame:
        hashes = materialize(_hash_lines(documents), "line-hashes")
        occurrences = materialize(_sort_occurrences(hashes), "sorted-lines")
        place = F.struct("doc_id", "position")
        common = (
            occurrences.filter("is_first")
            .groupBy(*_LINE_HASH_COLUMNS)
            .agg(F.count("*").alias("documents"), F.min(place).alias("first_place"))
            .filter(F.col("documents") >= min_documents)
        )
        dropped = Lookup(common, _LINE_HASH_COLUMNS, "common-lines").join(
            occurrences, ["doc_id"]
        )
        if keep_first:
            dropped = dropped.filter(place != F.col("first_place"))
        positions = F.sort_array(F.collect_set("position")).alias("positions")
        per_document = dropped.groupBy(*TEXT_KEY).agg(positions)
        return per_document.select(
            *TEXT_KEY, _run_length_encode(F.col("positions")).alias("keep_runs")
        )

    return materialize_with_cleanup(documents.sparkSession, build, "keep-bitmaps")


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Cut the texts as :func:`keep_bitmaps` says, with the result of :func:`drop_common_lines`."""
    texts = with_text_key(documents)
    # Copies of a row cannot be dealt apart, so there is no use in scanning the texts for hot keys.
    marked = Lookup(bitmaps, TEXT_KEY, "bitmaps").join(
        texts, TEXT_KEY, "left", hot_in=bitmaps
    )
    lines = F.col("lines")
    runs = F.coalesce("keep_runs", F.array())
    last = F.try_element_at(runs, F.lit(-1))
    tail_start = F.coalesce(last["start"] + last["kept"] + last["dropped"], F.lit(0))
    kept = F.concat(
        F.flatten(
            F.transform(runs, lambda run: F.slice(lines, run["start"] + 1, run["kept"]))
        ),
        F.slice(lines, tail_start + 1, F.size(lines) - tail_start),
    )
    n_dropped = F.aggregate(runs, F.lit(0), lambda total, run: total + run["dropped"])
    return marked.withColumn("lines", evaluate_once(_split_lines())).select(
        "doc_id",
        F.array_join(kept, "\n").alias("text"),
        F.size(lines).cast("bigint").alias("n_lines"),
        n_dropped.cast("bigint").alias("n_dropped"),
        runs.alias("keep_runs"),
        "fields",
    )


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    A key is the line without white space at its ends and with A to Z in lower case. Lines with an
    empty key always stay. With ``keep_first``, so does a key's first line by document and position.

    Each input row gives one row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped``,
    ``keep_runs``, and the row's columns other than the text, whatever their names, in ``fields``.
    A null text is one empty line, and a text of any length is read whole. Rows of one id count as
    one document. A row without an id neither counts nor changes. No rows give no rows.
    """
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_documents, keep_first)
    )
