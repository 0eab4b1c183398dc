"""Exact substring deduplication: remove long passages that appear in an earlier document.

The corpus is matched against itself. It is split into shards, each indexed by a suffix automaton,
and text is streamed through the automata to compute matching statistics. Streaming all text through
every shard would be quadratic, so anchors first route each window to the shard it can match:

1. A window's anchor (minimizer) is the minimum hash of its word n-grams. Equal windows have equal
   anchors, and neighbouring windows usually share one.
2. An anchor's owner is the first document that contains it. A shard consists of one owner's
   passages whose anchors recur, and its probes are the later passages with those anchors.
3. A probe window that matches its shard is removed. An unmatched window may still equal one in
   another probe, so these go through another pass with the whole window as the anchor.

Hashes are only used for routing. The automata compare the actual words, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import arrays
from feedlens.llm.batches import (
    Columns,
    rows_to_columns,
    map_batches,
    map_partitions,
    iter_rows,
    text_bytes,
)
from feedlens.llm.decisions import TEXT_KEY, with_text_key
from feedlens.llm.suffix_automaton import SuffixAutomaton
from feedlens.operators.lookups import Lookup
from feedlens.operators.skew import salted_join
from feedlens.workspace import materialize, materialize_with_cleanup

# A passage is keyed by its document and its starting word offset.
_PASSAGE_KEY = [*TEXT_KEY, "start"]
_PASSAGE_SCHEMA = "doc_id bigint, text_hash int, start int"
# Matched runs of windows have null text. Unmatched runs keep theirs as input to the next pass.
_MATCH_RESULT_SCHEMA = f"{_PASSAGE_SCHEMA}, n_words int, text binary"
# Shorter n-grams produce fewer anchors, but those are more often shared by different windows.
_ANCHOR_WINDOW_FRACTION = 0.4
# Target probe words per salt bucket. Four times the shard's size is used if that is larger.
_WORDS_PER_SALT_BUCKET = 20_000
# Longer words count as several, so that a word limit also bounds the size in bytes.
_BYTES_PER_WORD = 32


def _find_anchor_runs(
    window: int, anchor_words: int, seed: int, batch: pa.RecordBatch
) -> Columns:
    """Find runs of consecutive windows (``first`` to ``last``) that share an anchor."""
    texts = [text.split() for text in batch["text"].to_pylist()]
    offsets = np.cumsum([0, *map(len, texts)])
    hashes = arrays.hash_words(list(chain.from_iterable(texts)), seed)
    ngram_hashes = arrays.sliding_reduce(hashes, anchor_words, arrays.mixed)
    min_hashes = arrays.sliding_reduce(
        ngram_hashes, window - anchor_words + 1, np.minimum
    )
    rows, positions = arrays.window_indices(offsets, window)
    anchors = min_hashes[positions].view(np.int64)
    starts, ends = arrays.find_equal_runs(rows, anchors)
    rows = rows[starts]
    first = positions[starts] - offsets[rows] + batch["start"].to_numpy()[rows]
    last = first + ends - starts - 1
    return *batch.select(_PASSAGE_KEY).take(rows).columns, anchors[starts], first, last


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge adjacent runs of windows that have the same owner. ``runs`` must be sorted."""

    def can_merge(left: Column, right: Column) -> Column:
        is_continuation = (left["last"] + 1 == right["first"]) & (
            left["owner"] == right["owner"]
        )
        return F.coalesce(is_continuation, F.lit(False))

    return F.zip_with(
        F.filter(runs, lambda run, index: ~can_merge(F.get(runs, index - 1), run)),
        F.filter(runs, lambda run, index: ~can_merge(run, F.get(runs, index + 1))),
        lambda first_run, last_run: first_run.withField("last", last_run["last"]),
    )


def _find_shared_runs(
    passages: DataFrame, window: int, anchor_words: int, seed: int
) -> DataFrame:
    """Find each passage's window ``runs`` whose anchors occur in several documents, with owners."""
    schema = f"{_PASSAGE_SCHEMA}, anchor bigint, first int, last int"
    anchor_runs = map_batches(
        passages, partial(_find_anchor_runs, window, anchor_words, seed), schema
    )
    anchors = materialize(anchor_runs, "anchors")
    owners = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("latest"))
        .filter(F.col("owner") < F.col("latest"))
        .drop("latest")
    )
    shared = salted_join(
        anchors, materialize(owners, "anchor-owners"), ["anchor"], ["doc_id"]
    )
    runs = F.sort_array(F.collect_set(F.struct("first", "last", "owner"))).alias("runs")
    return (
        shared.groupBy(*_PASSAGE_KEY)
        .agg(runs)
        .withColumn("runs", _merge_adjacent_runs(F.col("runs")))
    )


def _slice_passages(window: int, batch: pa.RecordBatch) -> Columns:
    segments = []
    for doc_id, text_hash, start, text, runs in iter_rows(
        batch, *_PASSAGE_KEY, "text", "runs"
    ):
        words = text.split()
        for run in runs:
            segment = words[run["first"] - start : run["last"] - start + window]
            passage_key = doc_id, text_hash, run["first"]
            segments.append(
                (*passage_key, len(segment), b" ".join(segment), run["owner"])
            )
    return rows_to_columns(segments, 6)


def _extract_shared_passages(
    passages: DataFrame, window: int, anchor_words: int, seed: int
) -> DataFrame:
    """Extract the text of each run from :func:`_find_shared_runs` as a passage with ``owner``."""
    find_runs = partial(_find_shared_runs, passages, window, anchor_words, seed)
    runs = materialize_with_cleanup(passages.sparkSession, find_runs, "shared-runs")
    with_runs = Lookup(runs, _PASSAGE_KEY, "runs").join(
        passages, _PASSAGE_KEY, hot_in=runs
    )
    segments = map_batches(
        with_runs,
        partial(_slice_passages, window),
        f"{_MATCH_RESULT_SCHEMA}, owner bigint",
    )
    return materialize(segments, "pieces")


def _match_windows(
    automaton: SuffixAutomaton, window: int, probe: list
) -> Iterator[tuple]:
    """Split a probe passage into maximal runs of matched or unmatched windows."""
    doc_id, text_hash, start, text = probe
    words = text.split()
    is_matched = np.array(automaton.matching_statistics(words)[window - 1 :]) >= window
    for first, end in zip(*arrays.find_equal_runs(is_matched)):
        run_words = words[first : end + window - 1]
        unmatched_text = None if is_matched[first] else b" ".join(run_words)
        yield doc_id, text_hash, start + first, len(run_words), unmatched_text


def _match_broadcast_shards(
    automata: Broadcast, window: int, batch: pa.RecordBatch
) -> Columns:
    results = []
    for owner, *probe in iter_rows(batch, "owner", *_PASSAGE_KEY, "text"):
        results += _match_windows(automata.value[owner], window, probe)
    return rows_to_columns(results, 5)


def _match_salted_shards(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Match probes against their shard. In each salt bucket, shard passages must precede probes."""
    automaton, current_key = None, None
    for batch in batches:
        results = []
        for owner, salt, *passage in iter_rows(
            batch, "owner", "lane", *_PASSAGE_KEY, "text"
        ):
            if (owner, salt) != current_key:
                automaton = SuffixAutomaton()
                current_key = (owner, salt)
            if passage[0] == owner:
                automaton.add(passage[-1])
            else:
                results += _match_windows(automaton, window, passage)
        yield rows_to_columns(results, 5)


def _is_probe() -> Column:
    return F.col("doc_id") != F.col("owner")


def _build_hot_shard_automata(
    segments: DataFrame, sizes: DataFrame, window: int, max_words: int
) -> dict:
    """Build automata for the shards probed most for their size, up to ``max_words`` in total."""
    ranked = (
        sizes.filter(F.col("words") <= max_words)
        .orderBy(F.desc(F.col("words_read") / F.col("words")), "owner")
        .take(max_words // window)
    )
    totals = accumulate(shard.words for shard in ranked)
    hot_owners = [
        shard.owner for shard, total in zip(ranked, totals) if total <= max_words
    ]
    automata = {owner: SuffixAutomaton() for owner in hot_owners}
    passages = segments.filter(_is_owner_in(automata) & ~_is_probe()).select(
        "owner", "text"
    )
    for owner, text in passages.collect():
        automata[owner].add(bytes(text))
    return automata


def _is_owner_in(owners: dict) -> Column:
    return (
        F.expr(f"owner IN ({', '.join(map(str, owners))})") if owners else F.lit(False)
    )


def _salt_shards(segments: DataFrame, sizes: DataFrame) -> DataFrame:
    """Salt each shard's probes to bound the work per bucket, replicating the shard to each one."""
    bucket_words = F.greatest(F.lit(_WORDS_PER_SALT_BUCKET), 4 * F.col("words"))
    salt_counts = sizes.select(
        "owner", F.ceil(F.col("words_read") / bucket_words).alias("lanes")
    )
    skewed_shards = Lookup(
        salt_counts.filter(F.col("lanes") > 1), ["owner"], "lane-counts"
    )
    n_salts = F.coalesce("lanes", F.lit(1))
    probe_salt = F.array(F.pmod(F.xxhash64(*_PASSAGE_KEY), n_salts))
    salt = F.explode(
        F.when(_is_probe(), probe_salt).otherwise(F.sequence(F.lit(0), n_salts - 1))
    )
    salted = skewed_shards.join(segments, _PASSAGE_KEY, "left").withColumn("lane", salt)
    return salted.repartition("owner", "lane").sortWithinPartitions(
        "owner", "lane", _is_probe()
    )


def _run_match_pass(
    passages: DataFrame, window: int, number: int, broadcast_words: int
) -> DataFrame:
    """Return the matched and unresolved runs of windows. All other windows are not duplicates."""
    anchor_words = window if number else max(1, int(window * _ANCHOR_WINDOW_FRACTION))
    segments = _extract_shared_passages(passages, window, anchor_words, seed=number)
    word_count = F.greatest("n_words", F.ceil(F.length("text") / _BYTES_PER_WORD))
    sizes = segments.groupBy("owner").agg(
        F.sum(F.when(~_is_probe(), word_count)).alias("words"),
        F.sum(F.when(_is_probe(), word_count)).alias("words_read"),
    )
    automata = _build_hot_shard_automata(segments, sizes, window, broadcast_words)
    match = partial(
        _match_broadcast_shards,
        segments.sparkSession.sparkContext.broadcast(automata),
        window,
    )
    broadcast_results = map_batches(
        segments.filter(_is_owner_in(automata) & _is_probe()),
        match,
        _MATCH_RESULT_SCHEMA,
    )
    salted = _salt_shards(segments.filter(~_is_owner_in(automata)), sizes)
    return broadcast_results.union(
        map_partitions(
            salted, partial(_match_salted_shards, window), _MATCH_RESULT_SCHEMA
        )
    )


def _find_repeated_runs(
    texts: DataFrame, window: int, broadcast_words: int
) -> DataFrame:
    """Return each text's duplicate word spans (``start``, ``n_words``) as ``repeats``.

    Two passes resolve every window unless there is a hash collision, which takes another pass.
    """
    passages = texts.filter(F.col("doc_id").isNotNull()).withColumn("start", F.lit(0))
    pass_results = []
    for number in count():
        run_pass = partial(_run_match_pass, passages, window, number, broadcast_words)
        pass_results.append(
            materialize_with_cleanup(texts.sparkSession, run_pass, "window-outcomes")
        )
        passages = pass_results[-1].filter(F.col("text").isNotNull()).drop("n_words")
        if passages.isEmpty():
            break
    matched = reduce(DataFrame.union, pass_results).filter(F.col("text").isNull())
    repeats = F.collect_set(F.struct("start", "n_words")).alias("repeats")
    return matched.groupBy(*TEXT_KEY).agg(repeats)


def _remove_repeats(batch: pa.RecordBatch) -> Columns:
    results = []
    for doc_id, text, repeats in iter_rows(batch, "doc_id", "text", "repeats"):
        words = text.split()
        kept_words = []
        spans = []
        cursor = 0
        for start, size in sorted(
            (run["start"], run["n_words"]) for run in repeats or ()
        ):
            kept_words += words[cursor:start]
            span_start = spans.pop()[0] if spans and start <= cursor else start
            cursor = max(cursor, start + size)
            spans.append((span_start, cursor))
        kept_words += words[cursor:]
        results.append(
            (
                doc_id,
                b" ".join(kept_words),
                len(words),
                len(words) - len(kept_words),
                spans,
            )
        )
    return rows_to_columns(results, 5)


def drop_repeated_passages(
    documents: DataFrame, window: int = 50, broadcast_words: int = 50_000
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization, and all windows are
    matched against the original input. Automata for the hottest shards are broadcast, up to
    ``broadcast_words`` words in total. Other shards are shuffled only to the tasks that probe them,
    which gives the same result.

    Returns one row per input row: ``doc_id``, the remaining words joined by spaces as ``text``,
    ``n_words``, ``n_removed`` and the maximal ``removed_spans`` (``start`` and exclusive ``end``
    word offsets). Null texts have no words, and long texts are never truncated. Repeats within a
    text, or across rows with the same id, are kept. Rows with a null id are excluded from matching.
    Other columns are ignored, and empty input gives empty output.
    """
    texts = with_text_key(documents).select(*TEXT_KEY, text_bytes())
    find_repeats = partial(_find_repeated_runs, texts, window, broadcast_words)
    repeats = materialize_with_cleanup(
        documents.sparkSession, find_repeats, "repeated-runs"
    )
    with_repeats = Lookup(repeats, TEXT_KEY, "repeats").join(
        texts, TEXT_KEY, "left", hot_in=repeats
    )
    schema = (
        "doc_id bigint, text binary, n_words bigint, n_removed bigint, "
        "removed_spans array<struct<start int, end int>>"
    )
    cleaned = map_batches(with_repeats, _remove_repeats, schema)
    return cleaned.withColumn("text", F.col("text").cast("string"))
