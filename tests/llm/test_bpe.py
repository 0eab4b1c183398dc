import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.llm import production, queries
from feedlens.llm.bpe import BpeTokenizer
from feedlens.llm.merge_automaton import MergeAutomaton
from feedlens.llm.tokenizer_file import Vocabulary, decode_token_text
from feedlens.llm.word_splitter import TABULATED_CHARACTERS, WordSplitter
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    sample_rows,
    sha256,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import make_df

EDGE_CASE_TEXTS = [
    "It's what we'Re told: ''s 'll've 1984½!",
    "a<|endoftext|><|startoftext|> b <|ENDOFTEXT|> </w>",
    "é ǅ ΣΑΣ ﬁ 　 \x1c \x85",
    "a" * 5001,
    "ha" * 999 + "!" * 77,
]


def reference_bpe_merge(tokens, n_symbols, merges):
    for merged_id, pair in enumerate(merges, start=n_symbols):
        index = 0
        while index < len(tokens):
            if tuple(tokens[index : index + 2]) == pair:
                tokens[index : index + 2] = [merged_id]
            index += 1
    return tokens


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(), st.lists(st.integers(0, 1), max_size=40))
def test_automaton_path_matches_reference_bpe(seed, symbols):
    rng = random.Random(seed)
    merges = [(rng.randrange(n), rng.randrange(min(n, 7))) for n in range(2, 25)]
    path = MergeAutomaton(2, merges).path("".join(map(chr, symbols)))
    assert path == reference_bpe_merge(list(symbols), 2, merges)


def test_word_splitter_matches_reference_pre_tokenizer():
    reference = Tokenizer.from_file(tokenizer_path())
    characters = filter(TABULATED_CHARACTERS.fullmatch, map(chr, range(0xD800)))
    rng = random.Random(0)
    texts = ["".join(f"a{c}{c}1{c}!{c} " for c in characters), ""]
    texts += ["".join(rng.choices("''srevlLt 1.", k=30)) for _ in range(300)]
    normalized = map(reference.normalizer.normalize_str, texts)
    expected = [reference.pre_tokenizer.pre_tokenize_str(text) for text in normalized]
    actual = WordSplitter(json.loads(reference.to_str())).split(texts).to_pylist()
    assert actual == [
        [decode_token_text(word) for word, _ in words] for words in expected
    ]


@pytest.mark.parametrize("name", [production.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_DOCUMENTS]
    reference = Tokenizer.from_file(tokenizer_path(name))
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    tokenizer = BpeTokenizer(spark, tokenizer_path(name))
    encoded_df = tokenizer.encode(with_clashing_columns(spark, rows).coalesce(1))
    assert list(map(tuple, encoded_df.collect())) == expected
    expected_texts = [
        (doc_id, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    ]
    assert to_multiset(tokenizer.decode(encoded_df)) == to_multiset(expected_texts)


def test_decoding_skips_null_and_unknown_ids(spark):
    rows = [(1, None), (2, []), (3, [320, None, -1, 10**9, 321])]
    encoded_df = make_df(spark, rows, "doc_id bigint, ids array<bigint>").coalesce(1)
    decoded_df = BpeTokenizer(spark, tokenizer_path()).decode(encoded_df)
    assert to_multiset(decoded_df) == to_multiset(
        [(1, ""), (2, ""), (3, "a</w> b</w>")]
    )


def test_empty_input(spark):
    tokenizer = BpeTokenizer(spark, tokenizer_path())
    assert tokenizer.round_trip(with_clashing_columns(spark, [])).collect() == []


def test_rejects_out_of_order_merges():
    tokenizer_config = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    tokenizer_config["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="out of order"):
        Vocabulary(tokenizer_config)


def test_round_trip_query_matches_reference_tokenizer(spark, sample_dir):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        )
    assert to_multiset(queries.token_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )
