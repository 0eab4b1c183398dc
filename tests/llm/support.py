"""Synthetic corpora and edge-case rows that every operator must handle."""

import hashlib
import os
import random
from collections import Counter

import pyarrow.parquet as pq

from feedlens.llm.production import TOKENIZER_FILE
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CLASHING_COLUMNS = """
    bucket component_id fields fingerprint grade ids keep_runs label lane lines node owner position
    row score spans start text_hash vector verdict
""".split()


def words(count, seed, vocabulary=5000):
    """Generate ``count`` random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count, seed, vocabulary=5000):
    return " ".join(words(count, seed, vocabulary))


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "Twice the very same row"),
    (9004, "Twice the very same row"),
    (None, "A text without an id"),
    (None, None),
    (-(2**63), "ÉÈ Zoë İ ΟΔΟΣ 漢字 😀 no\xa0break \x00 nul"),
    (2**63 - 1, random_text(30_000, "very long")),
]


def with_clashing_columns(spark, rows, schema=DOCUMENT_SCHEMA):
    extra_fields = ", ".join(f"{name} string" for name in CLASHING_COLUMNS)
    return make_df(
        spark, [(*row, *CLASHING_COLUMNS) for row in rows], f"{schema}, {extra_fields}"
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of tuples to a Counter for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def sample_rows(data_dir, table, *columns):
    values_by_column = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values_by_column.values()))


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def connected_component_ids(ids, edges):
    """Return the minimum ID in each row's connected component. ``edges`` are pairs of row indices."""
    min_ids = list(ids)
    while pending_edges := [(a, b) for a, b in edges if min_ids[a] != min_ids[b]]:
        for a, b in pending_edges:
            min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b])
    return min_ids


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Arrow", "Pandas"))
