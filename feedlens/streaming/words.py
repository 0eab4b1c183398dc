"""Running, windowed and top-N word counts over a stream of ``sent_at`` and ``line``."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.times import DAY_MS
from feedlens.operators.ranking import top_n_per_group
from feedlens.operators.sequences import with_running_sums
from feedlens.operators.words import count_words, split_into_words
from feedlens.sources.stored_tables import KeyedTable
from feedlens.streaming.sinks import (
    Destination,
    StreamingResult,
    make_sum_reducer,
    start_upsert,
)

WINDOW_WORD_KEYS = ["window_start", "word"]
# The error of a frequent-items sketch with m counters is at most 2.7 / m of the total count.
_COUNTERS_PER_CANDIDATE = 6
_FREQUENT_SHARE = 0.001


@dataclass(frozen=True)
class EventTimeWindows:
    """Event-time windows of length ``seconds`` that end at every multiple of ``slide_seconds``.

    Windows are tumbling by default. A longer slide samples the stream; a shorter one makes windows
    overlap. Late data is always accepted unless ``max_lateness`` sets a watermark delay, such as
    "10 minutes". The watermark bounds the state size but drops lines that arrive after the delay.
    """

    seconds: int = 5
    slide_seconds: int | None = None
    max_lateness: str | None = None


def count_words_per_window(lines: DataFrame, windows: EventTimeWindows) -> DataFrame:
    """Count each word's ``occurrences`` per window, identified by ``window_start``."""
    slide = windows.slide_seconds or windows.seconds
    if windows.max_lateness:
        lines = lines.withWatermark("sent_at", windows.max_lateness)
    # Spark does not allow gaps between windows, so use a full period and filter out its leading gap.
    period = max(windows.seconds, slide)
    if slide > windows.seconds:
        lines = lines.filter(
            F.pmod(F.unix_seconds("sent_at"), slide) >= slide - windows.seconds
        )
    window = F.window(
        "sent_at", f"{period} seconds", f"{slide} seconds", f"{-period % slide} seconds"
    )
    window_start = F.timestamp_seconds(F.unix_seconds("window.end") - windows.seconds)
    return (
        split_into_words(lines)
        .groupBy(window, "word")
        .agg(F.count("*").alias("occurrences"))
        .select(window_start.alias("window_start"), "word", "occurrences")
    )


def _changed_running_totals(
    batch_counts: DataFrame, counts: DataFrame, totals: DataFrame
) -> DataFrame:
    """Recompute each word's ``running_total`` from its earliest window in ``batch_counts`` onward.

    Subtracting later windows' counts from the word's overall total avoids reading earlier windows.
    """
    window_start = F.col("window_start")
    (min_window_start,) = batch_counts.agg(F.min(window_start)).toArrow()[0].to_pylist()
    changed_words = batch_counts.groupBy("word").agg(F.min(window_start).alias("since"))
    affected_df = (
        counts.filter(window_start >= min_window_start)
        .join(
            changed_words.join(
                totals.withColumnRenamed("occurrences", "total"), "word"
            ),
            "word",
        )
        .filter(window_start >= F.col("since"))
        .withColumn("countdown", -F.unix_millis(window_start))
    )
    day_bucket = F.floor(F.col("countdown") / DAY_MS)
    suffix_sums = with_running_sums(
        affected_df,
        ["word"],
        day_bucket,
        ["countdown"],
        {"onward": F.col("occurrences")},
    )
    running_total = F.col("total") - F.col("onward") + F.col("occurrences")
    return suffix_sums.select(*WINDOW_WORD_KEYS, running_total.alias("running_total"))


def start_total_counts(lines: DataFrame, destination: Destination) -> StreamingResult:
    """Maintain each word's total count since the start of the stream."""
    return start_upsert(count_words(lines), ["word"], destination)


def start_window_counts(
    lines: DataFrame,
    destination: Destination,
    windows: EventTimeWindows = EventTimeWindows(),
) -> StreamingResult:
    """Maintain word counts per window."""
    return start_upsert(
        count_words_per_window(lines, windows), WINDOW_WORD_KEYS, destination
    )


def start_running_totals(
    lines: DataFrame,
    destination: Destination,
    windows: EventTimeWindows = EventTimeWindows(),
) -> StreamingResult:
    """Maintain each word's cumulative count up to and including each window it appears in.

    A late line updates only its own words' totals, from its window onward. Counts are stored in
    tables instead of streaming state, so late data is never dropped, regardless of ``windows``.
    """
    spark = lines.sparkSession
    window_counts = count_words_per_window(lines, windows)
    counts, totals = (
        KeyedTable(
            spark,
            f"{destination.output}/{name}",
            df.schema,
            make_sum_reducer(df.columns[:-1]),
        )
        for name, df in (
            ("counts", window_counts),
            ("totals", window_counts.drop("window_start")),
        )
    )
    template_df = window_counts.withColumnRenamed("occurrences", "running_total")
    result = destination.table("result", template_df, WINDOW_WORD_KEYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_counts = counts.apply_batch(
            count_words_per_window(batch_df, windows), batch_id
        )
        totals.apply_batch(
            make_sum_reducer(["word"])(batch_counts.drop("window_start")), batch_id
        )
        return result.upsert(
            _changed_running_totals(batch_counts, counts.read(), totals.read()),
            batch_id,
        )

    return StreamingResult(destination.start(lines, process_batch), result.read)


def start_top_words(
    lines: DataFrame,
    destination: Destination,
    windows: EventTimeWindows = EventTimeWindows(),
    limit: int = 3,
) -> StreamingResult:
    """Maintain the ``limit`` most frequent words per window, breaking ties by ascending word.

    Each batch also writes all word counts for the changed windows to the ``rankings`` table,
    sorted by descending count.
    """
    counts = count_words_per_window(lines, windows)
    rank_order = [F.desc("occurrences"), "word"]

    def get_top_words(counts_df: DataFrame) -> DataFrame:
        top_df = top_n_per_group(
            counts_df, ["window_start"], rank_order, limit, "word_rank"
        )
        return top_df.select("window_start", "word_rank", "word", "occurrences")

    detail = destination.table("detail", counts, WINDOW_WORD_KEYS)
    rankings = destination.table("rankings", counts, WINDOW_WORD_KEYS)
    result = destination.table(
        "result", get_top_words(rankings.read()), ["window_start", "word_rank"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        affected_df = detail.groups_touched_by(
            detail.upsert(batch_df, batch_id), "window_start"
        )
        ranked_df = rankings.upsert(
            affected_df.orderBy("window_start", *rank_order), batch_id
        )
        return result.upsert(get_top_words(ranked_df), batch_id)

    return StreamingResult(destination.start(counts, process_batch), result.read)


def frequent_words(
    summary: DataFrame, min_support: float = _FREQUENT_SHARE
) -> DataFrame:
    """Extract the frequent words from the one-row summary written by :func:`start_frequent_words`."""
    words = summary.select(
        F.inline("top").alias("word", "count_estimate"), "total_words"
    )
    return words.filter(
        F.col("count_estimate") >= 1.5 * min_support * F.col("total_words")
    )


def start_frequent_words(
    lines: DataFrame, destination: Destination, min_support: float = _FREQUENT_SHARE
) -> StreamingResult:
    """Track the most frequent words (heavy hitters) with state size independent of the vocabulary.

    Every word with a relative frequency of at least ``2 * min_support`` is reported, and none below
    ``min_support``. The state is a single frequent-items sketch sized for an error below
    ``min_support / 2``, so a reporting threshold of ``1.5 * min_support`` meets both guarantees.
    """
    n_candidates = math.ceil(1 / min_support)
    n_counters = _COUNTERS_PER_CANDIDATE * n_candidates
    top_k = F.call_function(
        "approx_top_k", F.col("word"), F.lit(n_candidates), F.lit(n_counters)
    )
    summary = split_into_words(lines).agg(
        top_k.alias("top"), F.count("*").alias("total_words")
    )
    result = start_upsert(summary, [], destination)
    return StreamingResult(
        result.query, lambda: frequent_words(result.current(), min_support)
    )
