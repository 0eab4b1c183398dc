"""A quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training only
needs fixed-size sums. These are aggregated per partition over all labelled documents.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import (
    Columns,
    to_list_array,
    to_matrix,
    select_id_and_bytes,
    map_batches,
    sum_over_batches,
)
from feedlens.workspace import materialize, released_afterwards

# Byte classes whose relative frequencies are included in the text statistics.
_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        ".,;:",
        "!?",
        "#$%&*+<=>@\\^_{|}~",
    )
]
N_STATISTICS = len(_BYTE_CLASSES) + 8
_CALIBRATION_BINS = 300
# The regression targets are 0 and 1, so raw scores rarely fall outside this range.
_SCORE_RANGE = (-0.25, 1.25)


def _compute_statistics(text: bytes) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    byte_freqs = byte_counts / max(len(text), 1)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_distinct = len(set(words))
    return [
        *(byte_freqs[byte_class].sum() for byte_class in _BYTE_CLASSES),
        -(nonzero_freqs @ np.log2(nonzero_freqs)),
        np.log(n_words),
        np.log1p(len(text) / n_words),
        np.log(n_words / n_lines),
        n_distinct / n_words,
        np.log1p(n_distinct) / np.log1p(n_words),
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
    ]


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the text ``statistics`` for each document.

    The statistics are the frequencies of seven byte classes, byte entropy, word count, mean word
    and line length, distinct word and line ratios, and the fraction of lines that end a sentence.
    """

    def compute_batch_statistics(batch: pa.RecordBatch) -> Columns:
        statistics = np.array(
            [_compute_statistics(text) for text in batch["text"].to_pylist()]
        )
        return batch["doc_id"], to_list_array(statistics)

    return map_batches(
        select_id_and_bytes(documents),
        compute_batch_statistics,
        "doc_id bigint, statistics array<double>",
    )


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features for the kernel ``exp(-|(x - y) / bandwidths|^2 / 2)``, plus bias."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample ``n_features // 2`` frequencies; each yields a sine and a cosine feature."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(bandwidths), n_features // 2)
        )
        return cls(samples / bandwidths[:, None])

    def of(self, points: np.ndarray) -> np.ndarray:
        """Transform each row of ``points`` into a feature vector."""
        phases = points @ self.frequencies
        features = np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(
            phases.shape[1]
        )
        return np.column_stack([features, np.ones(len(points))])


def fit_isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``sums / counts`` using pool adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    return np.concatenate(
        [np.full(int(size), total / count) for total, count, size in pools]
    )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on ``features``, and a calibration curve from raw score to positive rate."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    good_shares: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] per :func:`compute_text_statistics` row."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            predictions = (
                self.features.of(to_matrix(batch["statistics"])) @ self.weights
            )
            return batch["doc_id"], np.interp(
                predictions, self.raw_scores, self.good_shares
            )

        return map_batches(statistics, score_batch, "doc_id bigint, score double")


def _estimate_bandwidths(examples: DataFrame) -> np.ndarray:
    """Estimate kernel bandwidths that put two typical documents just over one bandwidth apart."""
    stddev_exprs = [
        F.stddev_pop(F.col("statistics")[index]) for index in range(N_STATISTICS)
    ]
    stddevs = np.array(
        [stddev or 0.0 for stddev in examples.agg(*stddev_exprs).first()]
    )
    return np.where(stddevs > 1e-9, stddevs, 1.0) * np.sqrt(N_STATISTICS)


def fit_quality(
    examples: DataFrame, n_features: int = 256, ridge: float = 0.1, seed: int = 0
) -> QualityModel:
    """Fit a quality model on all ``examples``, each with ``statistics`` and a 0/1 ``label``.

    Calibration uses leave-one-out scores, which have a closed form for ridge regression, so no
    holdout set is needed. If there are no examples, every score is 0.5.
    """
    features = FourierFeatures.draw(_estimate_bandwidths(examples), n_features, seed)
    n_weights = features.of(np.zeros((1, N_STATISTICS))).shape[1]

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        design = features.of(to_matrix(batch["statistics"]))
        return design.T @ np.column_stack([design, batch["label"].to_numpy()])

    equations = sum_over_batches(
        examples, compute_normal_equations, (n_weights, n_weights + 1)
    )
    inverse = np.linalg.pinv(
        equations[:, :n_weights] + ridge * np.eye(n_weights), hermitian=True
    )
    weights = inverse @ equations[:, n_weights]

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        design = features.of(to_matrix(batch["statistics"]))
        labels = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", design @ inverse, design)
        loo_scores = np.clip(
            (design @ weights - leverage * labels) / (1 - leverage), *_SCORE_RANGE
        )
        return np.array(
            [
                np.histogram(
                    loo_scores, _CALIBRATION_BINS, _SCORE_RANGE, weights=hist_weights
                )[0]
                for hist_weights in (None, loo_scores, labels)
            ]
        )

    histograms = sum_over_batches(examples, compute_histograms, (3, _CALIBRATION_BINS))
    counts, score_sums, label_sums = histograms[:, histograms[0] > 0]
    if not len(counts):
        return QualityModel(features, weights, np.zeros(1), np.full(1, 0.5))
    return QualityModel(
        features, weights, score_sums / counts, fit_isotonic(label_sums, counts)
    )


def score_quality(documents: DataFrame, labels: DataFrame, **fit_options) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return a ``score`` for every ``doc_id``.

    Scores depend only on the text; other columns are ignored. Labels other than 0 and 1 and labels
    with no matching document are dropped, and duplicate labels count once. Returns one row per
    input row, including duplicates and rows with a null id; empty input produces empty output. Null
    text is scored as an empty string, and long texts are never truncated.
    """
    statistics = materialize(compute_text_statistics(documents), "text-statistics")
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        F.col("label").isin(0, 1)
    )
    with released_afterwards(documents.sparkSession):
        examples = materialize(
            statistics.join(valid_labels.distinct(), "doc_id"), "quality-examples"
        )
        model = fit_quality(examples, **fit_options)
    return model.score(statistics)
