import zlib

import numpy as np
import pytest

from feedlens.llm import queries
from feedlens.llm.quality import FourierFeatures, fit_isotonic, score_quality
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    random_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, label int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1).of(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_fit_pools_adjacent_violators():
    fitted = fit_isotonic(np.array([0.0, 3, 0, 1, 2]), np.array([2.0, 3, 1, 4, 2]))
    assert fitted.tolist() == [0, 0.5, 0.5, 0.5, 1]


def test_predicts_held_out_labels(spark, sample_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(scored) == len(sample_rows(sample_dir, "documents", "doc_id"))
    for doc_id, held_out, score, predicted in scored.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = sample_rows(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        scored[n].predicted == label for n, label in labels if scored[n].held_out
    ]
    assert np.mean(is_correct) >= 0.95


def test_handles_edge_case_documents_and_labels(spark):
    # The low-quality texts are deliberately corrupted for this test.
    rows = [
        (n, random_text(50 + n, n) + "." if n % 2 else "BUY!!! $$$ " * (9 + n))
        for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (None, 1),
        (41, None),
        (43, 7),
        (777, 0),
    ]
    documents = with_clashing_columns(spark, rows + EDGE_CASE_DOCUMENTS)
    scored = score_quality(documents, make_df(spark, labels, LABEL_SCHEMA)).collect()
    assert to_multiset(row[:1] for row in scored) == to_multiset(
        row[:1] for row in rows + EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= score <= 1 for _, score in scored)
    scores = dict(scored)
    assert [round(scores[n]) for n in range(40, 60)] == [n % 2 for n in range(40, 60)]
    assert scores[9001] == scores[9002]


@pytest.mark.parametrize("rows", [[], [(1, "text")]])
def test_score_defaults_to_half_without_labels(spark, rows):
    scored = score_quality(
        with_clashing_columns(spark, rows), make_df(spark, [], LABEL_SCHEMA)
    )
    assert [row.score for row in scored.collect()] == [0.5] * len(rows)
