import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from feedlens.llm.tables import SCHEMAS
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    random_text,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import append_table_file, make_arrow_table

BENCHMARK_ITEM = random_text(20, "item")
CLEAN = {doc_id: random_text(60, doc_id) for doc_id in range(30)}
# "grub" is a placeholder toxic term for these tests.
TOXIC = {
    doc_id: f"{random_text(60, doc_id)} grub grub grub" for doc_id in range(30, 45)
}
FOOTER = "\nAll rights reserved"
ROWS = [
    *((doc_id, text + FOOTER) for doc_id, text in CLEAN.items()),
    *TOXIC.items(),
    (50, CLEAN[3].upper()),
    (51, f"{random_text(30, 51)} {BENCHMARK_ITEM}"),
]


def write_corpus(data_dir, documents):
    labels = [(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(5, 40)]
    tables = {
        "documents": documents,
        "labels": labels,
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, rows in tables.items():
        append_table_file(data_dir, name, make_arrow_table(rows, SCHEMAS[name]))
    return str(data_dir)


def test_tokenizes_only_clean_deduplicated_text(spark, tmp_path):
    reference = Tokenizer.from_file(tokenizer_path())
    actual = corpus_pipeline.run(spark, write_corpus(tmp_path, ROWS)).collect()
    expected = {
        doc_id: reference.encode(text, add_special_tokens=False).ids
        for doc_id, text in CLEAN.items()
    }
    assert {row.doc_id: row.ids for row in actual} == expected


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("toxicity", TOXIC),
        ("line_dedup", []),
        ("simhash_near_dedup", [9002, 9003]),
        ("decontamination", [51]),
    ],
)
def test_stage_drops_only_expected_rows_and_preserves_schema(
    spark, tmp_path, name, dropped
):
    rows = ROWS[:-2] + ROWS[-1:] + EDGE_CASE_DOCUMENTS
    input_df = with_clashing_columns(spark, rows)
    output_df = dict(corpus_pipeline.STAGES)[name](
        spark, input_df, write_corpus(tmp_path, [])
    )
    if name == "line_dedup":
        rows = [(doc_id, (text or "").removesuffix(FOOTER)) for doc_id, text in rows]
    assert output_df.dtypes == input_df.dtypes
    assert to_multiset(output_df) == to_multiset(
        (doc_id, text, *CLASHING_COLUMNS)
        for doc_id, text in rows
        if doc_id not in dropped
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
