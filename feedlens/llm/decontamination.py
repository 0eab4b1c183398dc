"""Detect documents that contain a large part of a benchmark item, even if it is reordered.

A seed is an n-gram of ``min_match`` tokens. Every tile consists of seeds, so each document is first
reduced to an excerpt: the tokens covered by seeds that pass a fixed-size Bloom filter built from
the benchmark. Excerpts are joined to items on seeds, and each candidate pair is scored with greedy
string tiling. The corpus is read once and never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import arrays
from feedlens.llm.batches import (
    Columns,
    decode_texts,
    select_id_and_bytes,
    map_batches,
    iter_rows,
    text_bytes,
)
from feedlens.llm.string_tiling import greedy_string_tiling
from feedlens.llm.terms import extract_terms
from feedlens.operators.lookups import Lookup
from feedlens.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_with_metrics,
)

# The filter is capped at 16 MiB. A higher false positive rate only makes the excerpts longer.
_FILTER_WORDS_PER_SEED = 64
_MAX_FILTER_WORDS = 1 << 21
# Placeholder for tokens omitted from an excerpt.
_GAP_TOKEN = 0


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened term hashes of ``texts`` and each text's offsets into them."""
    terms = extract_terms(decode_texts(texts))
    dict_encoded = terms.values.dictionary_encode()
    hashes = arrays.hash_words(
        dict_encoded.dictionary.cast("binary").to_numpy(zero_copy_only=False)
    )
    return hashes[dict_encoded.indices.to_numpy()], terms.offsets.to_numpy()


def _group_by_text(
    values: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group the ``values`` at sorted token ``positions`` into one list per text."""
    selected = values[positions].view(np.int64)
    return pa.ListArray.from_arrays(np.searchsorted(positions, offsets), selected)


def _tokenize_items(min_match: int, batch: pa.RecordBatch) -> Columns:
    tokens, offsets = _tokens(batch["text"])
    seeds = arrays.sliding_reduce(tokens, min_match, arrays.mixed)
    return (
        batch["item_id"],
        _group_by_text(tokens, np.arange(len(tokens)), offsets),
        _group_by_text(seeds, arrays.window_indices(offsets, min_match)[1], offsets),
    )


def _deduplicate_items(benchmark_df: DataFrame, min_match: int) -> DataFrame:
    """Deduplicate items by ``tokens``, keeping the lowest ``item_id``. Drop items with no seeds."""
    texts_df = benchmark_df.select(F.col("item_id").cast("bigint"), text_bytes())
    schema = "item_id bigint, tokens array<bigint>, seeds array<bigint>"
    return (
        map_batches(texts_df, partial(_tokenize_items, min_match), schema)
        .filter(F.size("seeds") > 0)
        .groupBy(F.xxhash64("tokens").alias("item"), "tokens", "seeds")
        .agg(F.min("item_id").alias("item_id"))
    )


def _build_seed_filter(items_df: DataFrame, n_seeds: int) -> np.ndarray:
    """Build a bitset of item seeds: the low 6 bits select the bit, and the next bits the word."""
    n_words = min(
        1 << (n_seeds * _FILTER_WORDS_PER_SEED).bit_length(), _MAX_FILTER_WORDS
    )
    nonzero_words = (
        items_df.select(F.explode("seeds").alias("seed"))
        .groupBy(F.shiftright("seed", 6).bitwiseAND(n_words - 1).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(seed & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset


def _extract_excerpts(
    seed_filter: Broadcast, min_match: int, batch: pa.RecordBatch
) -> Columns:
    tokens, offsets = _tokens(batch["text"])
    seeds = arrays.sliding_reduce(tokens, min_match, arrays.mixed)
    bitset = seed_filter.value
    starts = arrays.window_indices(offsets, min_match)[1]
    hashes = seeds[starts].view(np.int64)
    starts = starts[
        (bitset[hashes >> 6 & len(bitset) - 1] >> (hashes & 63) & 1).astype(bool)
    ]
    covered = np.unique(starts[:, None] + np.arange(min_match))
    gaps = np.setdiff1d(covered + 1, np.r_[covered, offsets])
    seed_lists = _group_by_text(seeds, starts, offsets)
    tokens[gaps] = _GAP_TOKEN
    return (
        batch["doc_id"],
        _group_by_text(tokens, np.union1d(covered, gaps), offsets),
        seed_lists,
    )


def _select_prefix_filter_seeds(
    items_df: DataFrame, excerpt_seeds_df: DataFrame, min_match: int
) -> DataFrame:
    """Select each ``item``'s rarest seeds, such that any matching excerpt contains at least one.

    An item's most frequent seeds are dropped as long as together they cover too few tokens for a
    match. This stops boilerplate shared by many items and documents from creating candidate pairs.
    """
    frequencies_df = excerpt_seeds_df.groupBy("seed").agg(F.count("*").alias("readers"))
    seed_struct = F.struct("position", "seed", F.zeroifnull("readers").alias("readers"))
    item_seeds_df = (
        items_df.select(
            "item", "needed", F.posexplode("seeds").alias("position", "seed")
        )
        .join(frequencies_df, "seed", "left")
        .groupBy("item", "needed")
        .agg(F.sort_array(F.collect_list(seed_struct)).alias("seeds"))
    )

    def get_max_seed_frequency(position: Column) -> Column:
        start = F.greatest(position - min_match + 1, F.lit(1))
        return F.array_max(F.slice("seeds", start, position - start + 1)["readers"])

    positions = F.sequence(F.lit(1), F.size("seeds") + min_match - 1)
    max_frequencies = F.sort_array(
        F.transform(positions, get_max_seed_frequency), asc=False
    )
    cutoffs_df = item_seeds_df.select(
        "item", "seeds", F.get(max_frequencies, F.col("needed") - 1).alias("most")
    )
    exploded_df = cutoffs_df.select("item", "most", F.inline("seeds"))
    return exploded_df.filter(F.col("readers").between(1, F.col("most"))).select(
        "item", "seed"
    )


def _compute_coverage(min_match: int, batch: pa.RecordBatch) -> Columns:
    tilings = [
        greedy_string_tiling(*pair, min_match)
        for pair in iter_rows(batch, "tokens", "excerpt")
    ]
    n_covered = np.array([sum(tile.length for tile in tiles) for tiles in tilings])
    is_hit = n_covered >= batch["needed"].to_numpy()
    coverage = n_covered / batch["tokens"].value_lengths().to_numpy()
    return (
        batch["excerpt_hash"],
        batch["item_id"],
        coverage,
        list(map(len, tilings)),
        is_hit,
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    min_tokens: int = 1,
) -> DataFrame:
    """Flag documents whose tiles cover at least ``min_coverage`` of a benchmark item's tokens.

    ``benchmark_df`` has columns ``item_id`` and ``text``. Tokens are lowercased alphanumeric runs.
    A tile has at least ``min_match`` tokens, so shorter or null items never match. Items with
    identical tokens are deduplicated, keeping the lowest id. To avoid false positives from common
    phrases, the tiles must also cover at least ``min_tokens`` tokens, or all of a shorter item.

    Returns one row per input document row, including duplicates and rows with a null id. The
    columns are ``doc_id``, ``contaminated``, ``n_items`` (the number of matched items), and the
    ``item_id``, ``coverage`` and ``n_tiles`` of the match with the highest coverage (ties broken by
    lowest id). If nothing matches, the last three are null, 0 and 0.

    Null or empty text is never flagged, and long text is not truncated. Extra columns are ignored,
    and empty input produces empty output.
    """

    def build() -> DataFrame:
        coverage_tokens = F.ceil(F.round(F.size("tokens") * min_coverage, 9))
        required_tokens = F.greatest(
            coverage_tokens, F.least(F.size("tokens"), F.lit(min_tokens))
        ).cast("int")
        items_df = _deduplicate_items(benchmark_df, min_match).withColumn(
            "needed", required_tokens
        )
        items_df, metrics = materialize_with_metrics(
            items_df, "items", seeds=F.sum(F.size("seeds"))
        )
        bitset = _build_seed_filter(items_df, metrics["seeds"] or 0)
        extract_excerpts = partial(
            _extract_excerpts,
            documents_df.sparkSession.sparkContext.broadcast(bitset),
            min_match,
        )
        schema = "doc_id bigint, excerpt array<bigint>, seeds array<bigint>"
        doc_excerpts_df = map_batches(
            select_id_and_bytes(documents_df), extract_excerpts, schema
        )
        doc_excerpts_df = materialize(
            doc_excerpts_df.withColumn("excerpt_hash", F.xxhash64("excerpt")),
            "excerpts",
        )
        excerpts_df = (
            doc_excerpts_df.filter(F.size("seeds") > 0).drop("doc_id").distinct()
        )
        excerpts_df = materialize(excerpts_df, "distinct-excerpts")
        seeds_df = excerpts_df.select(
            "excerpt_hash", F.explode(F.array_distinct("seeds")).alias("seed")
        )
        prefix_seeds_df = _select_prefix_filter_seeds(items_df, seeds_df, min_match)
        seed_matches_df = Lookup(prefix_seeds_df, ["seed"], "item-seeds").join(
            seeds_df, ["excerpt_hash"]
        )
        pairs_df = (
            seed_matches_df.select("excerpt_hash", "item")
            .distinct()
            .join(excerpts_df, "excerpt_hash")
        )
        pairs_df = Lookup(items_df.drop("seeds"), ["item"], "item-tokens").join(
            pairs_df, ["excerpt_hash"]
        )
        schema = "excerpt_hash bigint, item_id bigint, coverage double, n_tiles int, hit boolean"
        coverage_df = map_batches(
            pairs_df.drop("seeds"), partial(_compute_coverage, min_match), schema
        )
        best_match = F.min(
            F.struct(-F.col("coverage"), "item_id", "coverage", "n_tiles")
        ).alias("best")
        hits = coverage_df.filter("hit").groupBy("excerpt_hash")
        hits = Lookup(
            hits.agg(F.count("*").alias("n_items"), best_match),
            ["excerpt_hash"],
            "hits",
        )
        return hits.join(doc_excerpts_df, ["doc_id"], "left").select(
            "doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "best.item_id",
            F.zeroifnull("best.coverage").alias("coverage"),
            F.zeroifnull("best.n_tiles").alias("n_tiles"),
        )

    return materialize_with_cleanup(documents_df.sparkSession, build, "contamination")
