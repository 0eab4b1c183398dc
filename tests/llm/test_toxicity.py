import random

import numpy as np
import pytest

from feedlens.llm.ordinal import SparseMatrix, fit_cumulative_link
from feedlens.llm.tables import read_table
from feedlens.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import make_df

LABEL_SCHEMA = "doc_id bigint, grade int"


def make_toxic_text(seed, insults):
    """Generate synthetic text containing ``insults`` variants of a fake insult."""
    rng = random.Random(seed)
    tokens = words(100, seed) + [f"Grub{rng.randrange(10**6)}!" for _ in range(insults)]
    return " ".join(rng.sample(tokens, len(tokens)))


def test_cumulative_link_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.random((6000, 3)) * (rng.random((6000, 3)) < 0.6)
    weights = np.array([4.0, 0.0, 2.0])
    thresholds = np.array([0.5, 2.0, 4.0])
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    design_matrix = SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape)
    fitted = fit_cumulative_link(
        design_matrix, grades, np.ones(len(dense)), penalty=0.1
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.25)


def test_grades_unseen_texts_and_treats_edge_cases_as_clean(spark):
    rows = [(n, make_toxic_text(n, insults=[0, 3, 20][n % 3])) for n in range(120)]
    labels = [(n, n % 3) for n in range(90)] + [
        (1, 0),
        (None, 2),
        (91, None),
        (92, -1),
        (777, 1),
    ]
    documents = with_clashing_columns(spark, rows + rows[:1] + EDGE_CASE_DOCUMENTS)
    model = fit_toxicity(
        documents, make_df(spark, labels, LABEL_SCHEMA), examples_per_grade=25
    )
    assert model.grades == [0, 1, 2] and model.thresholds[0] < model.thresholds[1]
    graded = [
        (row.doc_id, round(row.expected_severity), row.rejected)
        for row in model.grade(documents).collect()
    ]
    expected = [(n, n % 3, n % 3 > 0) for n, _ in rows + rows[:1]]
    assert to_multiset(graded) == to_multiset(
        expected + [(n, 0, False) for n, _ in EDGE_CASE_DOCUMENTS]
    )
    clean = model.keep_clean(documents)
    assert clean.columns == documents.columns
    assert to_multiset(clean.select("doc_id")) == to_multiset(
        (n,) for n, _, rejected in graded if not rejected
    )


def test_predicts_held_out_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("toxic", "grade")
    model = fit_toxicity(
        documents, labels.filter("doc_id % 4 > 0"), split_top_grade=True
    )
    assert model.grades == [0, 1, 2]
    rejected = dict(model.grade(documents).select("doc_id", "rejected").collect())
    held_out = [
        row
        for row in sample_rows(data_dir, "labels", "doc_id", "toxic")
        if row[0] % 4 == 0
    ]
    assert np.mean([rejected[n] for n, toxic in held_out if toxic]) >= 0.9
    assert np.mean([rejected[n] for n, toxic in held_out if not toxic]) <= 0.01


@pytest.mark.parametrize(
    ("rows", "labels", "expected"),
    [
        ([], [(1, 1)], []),
        ([(1, "a")], [], [0.0]),
        ([(1, "a"), (2, None)], [(1, 2)], [2.0, 2.0]),
    ],
    ids=["no rows", "no labels", "one grade"],
)
def test_grade_is_constant_with_fewer_than_two_classes(spark, rows, labels, expected):
    documents = with_clashing_columns(spark, rows)
    model = fit_toxicity(
        documents, make_df(spark, labels, LABEL_SCHEMA), split_top_grade=True
    )
    assert [
        row.expected_severity for row in model.grade(documents).collect()
    ] == expected
