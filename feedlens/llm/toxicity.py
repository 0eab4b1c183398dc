"""Toxicity classifier: ordinal regression on length-normalized term and stem frequencies."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import (
    Columns,
    decode_texts,
    map_batches,
    configure_workers,
    text_bytes,
)
from feedlens.llm.ordinal import SparseMatrix, fit_cumulative_link
from feedlens.llm.terms import extract_terms
from feedlens.workspace import materialize, released_afterwards

# Highest valid grade. Grade 0 means clean.
MAX_GRADE = 9
# Each term yields itself and its prefixes of these lengths as features, to match inflected forms.
_STEM_LENGTHS = range(3, 9)
# Feature counts are normalized per this many terms. It is also added to text lengths as smoothing.
_TERMS_PER_UNIT = 100
# Minimum z-score for feature selection: the mean grade of the texts containing a feature must be
# at least this many standard errors above the overall mean.
_MIN_SIGNIFICANCE = 3.0


class _BatchTerms:
    """Tokenized texts, with each term's text index in ``rows`` and dictionary id in ``numbers``."""

    def __init__(self, texts: pa.Array):
        term_lists = extract_terms(decode_texts(texts))
        encoded = term_lists.values.dictionary_encode()
        self._distinct = encoded.dictionary
        self.numbers = encoded.indices.to_numpy()
        self.lengths = term_lists.value_lengths().to_numpy()
        self.rows = np.repeat(np.arange(len(texts)), self.lengths)

    def feature_kinds(self) -> Iterator[pa.Array]:
        """Yield the distinct terms, then their stems per length (null if a term is too short)."""
        yield self._distinct
        lengths = pc.utf8_length(self._distinct)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self._distinct, 0, length)
            stems = pc.binary_join_element_wise(stems, "*", "")
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def counts(
        self, feature_ids: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count features per text, returning arrays of text indices, feature ids and counts.

        ``feature_ids`` maps each distinct term to its feature id, or to null if it has none.
        """
        features = feature_ids.fill_null(-1).to_numpy()[self.numbers]
        matched = np.flatnonzero(features >= 0)
        keys, counts = np.unique(
            self.rows[matched] << 32 | features[matched], return_counts=True
        )
        return keys >> 32, keys & 0xFFFFFFFF, counts


def _build_design_matrix(texts: pa.Array, features: pa.Array) -> SparseMatrix:
    """Build a text-by-feature matrix of log-scaled, length-normalized counts."""
    batch = _BatchTerms(texts)
    triplets = [
        batch.counts(pc.index_in(kind, features)) for kind in batch.feature_kinds()
    ]
    rows, columns, counts = map(np.concatenate, zip(*triplets))
    values = np.log1p(
        counts * _TERMS_PER_UNIT / (batch.lengths[rows] + _TERMS_PER_UNIT)
    )
    return SparseMatrix(rows, columns, values, (len(texts), len(features)))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted ordinal regression model.

    ``weights`` maps terms and ``stem*`` features to coefficients. ``thresholds`` are the cut points
    between consecutive ``grades``, which are in ascending order.
    """

    weights: dict[str, float]
    thresholds: list[float]
    grades: list[int]

    def _chances_above(self, documents: DataFrame) -> list[Column]:
        """Return, for each threshold, the probability that the ``text`` column grades above it."""
        configure_workers(documents.sparkSession)
        features = pa.array(list(self.weights), pa.string())
        weights = np.array(list(self.weights.values()))

        @F.arrow_udf("double")
        def linear_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                _build_design_matrix(texts, features).times(weights), pa.float64()
            )

        score = linear_score(text_bytes())
        return [1 / (1 + F.exp(threshold - score)) for threshold in self.thresholds]

    def _toxic_probability(self, tail_probs: list[Column]) -> Column:
        return F.lit(1.0) if self.grades[0] > 0 else next(iter(tail_probs), F.lit(0.0))

    def grade(self, documents: DataFrame, reject_threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``expected_severity``, ``toxic_probability`` and ``rejected``.

        ``toxic_probability`` is the probability of a grade above 0. A document is rejected if it
        is at least ``reject_threshold``. Each input row yields one output row, including
        duplicates and null ids, and empty input yields empty output. Null text is treated as
        empty, long text is never truncated, and other columns are ignored.
        """
        tail_probs = self._chances_above(documents)
        increments = [
            prob * int(gap) for prob, gap in zip(tail_probs, np.diff(self.grades))
        ]
        return documents.select(
            "doc_id",
            sum(increments, F.lit(float(self.grades[0]))).alias("expected_severity"),
            self._toxic_probability(tail_probs).alias("toxic_probability"),
        ).withColumn("rejected", F.col("toxic_probability") >= reject_threshold)

    def keep_clean(
        self, documents: DataFrame, reject_threshold: float = 0.5
    ) -> DataFrame:
        """Filter out the rows that :meth:`grade` rejects. Keeps all columns and does not shuffle."""
        probability = self._toxic_probability(self._chances_above(documents))
        return documents.filter(probability < reject_threshold)


def _sample_by_grade(labels: DataFrame, max_per_grade: int) -> DataFrame | None:
    """Take a stratified, hash-based sample of up to ``max_per_grade`` ids per grade.

    ``importance`` is the inverse sampling rate. Returns None if there are no valid labels.
    """
    valid = labels.filter(
        F.col("grade").between(0, MAX_GRADE) & F.col("doc_id").isNotNull()
    )
    graded = valid.groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade"))
    graded = materialize(graded, "grades")
    samples = [
        graded.filter(F.col("grade") == grade)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_grade)
        .withColumn("importance", F.lit(max(1.0, count / max_per_grade)))
        for grade, count in graded.groupBy("grade").count().collect()
    ]
    return reduce(DataFrame.union, samples) if samples else None


def _aggregate_feature_stats(batch: pa.RecordBatch) -> Columns:
    """Compute the document frequency and the sum of document grades per feature in a batch."""
    batch_terms = _BatchTerms(batch["text"])
    grades = batch["grade"].to_numpy()
    names, doc_freqs, grade_sums = [], [], []
    for kind in batch_terms.feature_kinds():
        encoded = kind.dictionary_encode()
        rows, columns, _ = batch_terms.counts(encoded.indices)
        names.append(encoded.dictionary)
        doc_freqs.append(np.bincount(columns))
        grade_sums.append(np.bincount(columns, grades[rows]))
    return (
        pa.concat_arrays(names),
        np.concatenate(doc_freqs),
        np.concatenate(grade_sums),
    )


def _select_features(examples: DataFrame, limit: int) -> pa.Array:
    """Select up to ``limit`` features most significantly associated with higher grades."""
    count, mean, variance = examples.agg(
        F.count("*"), F.avg("grade"), F.var_pop("grade")
    ).first()
    schema = "feature string, texts bigint, grade_sum double"
    doc_freq = F.sum("texts")
    std_error = F.sqrt(doc_freq * (1 - doc_freq / max(count, 1)) * (variance or 0.0))
    z_score = F.try_divide(F.sum("grade_sum") - doc_freq * (mean or 0.0), std_error)
    ranked_features = (
        map_batches(examples, _aggregate_feature_stats, schema)
        .groupBy("feature")
        .agg(z_score.alias("significance"))
        .filter(F.col("significance") >= _MIN_SIGNIFICANCE)
        .orderBy(F.desc("significance"), "feature")
    )
    return pa.array([row.feature for row in ranked_features.take(limit)], pa.string())


def _build_training_set(
    examples: DataFrame, features: pa.Array
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect the design matrix, grades and sample weights of ``examples`` to the driver."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        design = _build_design_matrix(batch["text"], features)
        order = np.argsort(design.rows, stable=True)
        offsets = np.searchsorted(design.rows[order], np.arange(len(batch) + 1))
        columns = pa.ListArray.from_arrays(offsets, design.columns[order])
        values = pa.ListArray.from_arrays(offsets, design.values[order])
        return batch["doc_id"], batch["grade"], batch["importance"], columns, values

    schema = "doc_id bigint, grade int, importance double, columns array<int>, values array<float>"
    table = map_batches(examples, featurize_batch, schema).toArrow().sort_by("doc_id")
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    design = SparseMatrix(rows, columns, values, (len(table), len(features)))
    return design, table["grade"].to_numpy(), table["importance"].to_numpy()


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_grade: int = 5000,
    max_features: int = 2000,
    penalty: float = 0.3,
    split_top_grade: bool = False,
) -> ToxicityModel:
    """Fit a toxicity model on the ``documents`` that have ``labels`` (``doc_id``, ``grade``).

    Training uses a hash-based sample of up to ``examples_per_grade`` documents per grade, weighted
    by inverse sampling rate, and the ``max_features`` most significant features. Grades that are
    null or outside 0 to :data:`MAX_GRADE` are dropped. If an id has several grades, the highest is
    used. Without labels, the model predicts grade 0 for every document.

    For binary labels, ``split_top_grade`` adds a severe grade. It is assigned to the toxic examples
    that score above their median in an initial fit, which have the highest density of toxic terms.
    """
    with released_afterwards(documents.sparkSession):
        matched_labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        sample = _sample_by_grade(matched_labels, examples_per_grade)
        if sample is None:
            return ToxicityModel({}, [], [0])
        labelled = documents.select("doc_id", text_bytes()).join(
            F.broadcast(sample), "doc_id"
        )
        examples = labelled.groupBy(*sample.columns).agg(F.max("text").alias("text"))
        examples = materialize(examples, "toxicity-examples")
        features = _select_features(examples, max_features)
        design, grades, sample_weights = _build_training_set(examples, features)

    def fit(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        levels, ranks = np.unique(targets, return_inverse=True)
        return *fit_cumulative_link(design, ranks, sample_weights, penalty), levels

    weights, thresholds, levels = fit(grades)
    if split_top_grade:
        scores = design.times(weights)
        is_top = grades == levels[-1]
        weights, thresholds, levels = fit(
            grades + (is_top & (scores > np.median(scores[is_top])))
        )
    nonzero_weights = {
        name: w for name, w in zip(features.to_pylist(), weights.tolist()) if w
    }
    return ToxicityModel(nonzero_weights, thresholds.tolist(), levels.tolist())
