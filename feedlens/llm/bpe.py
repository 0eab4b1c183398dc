"""Byte-pair encoding and decoding of a corpus, in one pass without a shuffle."""

import json
import re
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import Columns, decode_texts, select_id_and_bytes, map_batches
from feedlens.llm.merge_automaton import MergeAutomaton
from feedlens.llm.tokenizer_file import Vocabulary, decode_token_text
from feedlens.llm.word_splitter import WordSplitter

# Each worker caches token ids for up to this many short words, using about 80 MB.
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_ID_BYTES = 4


class _WordIdCache(dict):
    """A cache of packed token ids per word, computed by the merge automaton on a cache miss."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._automaton = MergeAutomaton(vocabulary.n_symbols, vocabulary.merges)

    def __missing__(self, word: str) -> bytes:
        path = self._automaton.path(self._vocabulary.symbols(word))
        ids = array("i", map(self._vocabulary.ids.__getitem__, path)).tobytes()
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


class _Codec:
    """A per-worker encoder and decoder compiled from a tokenizer file."""

    def __init__(self, config: dict):
        self._vocabulary = Vocabulary(config)
        self._splitter = WordSplitter(config)
        self._word_ids = _WordIdCache(self._vocabulary)
        self._labels = pa.array(self._vocabulary.labels)
        self._special_ids = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in self._vocabulary.special_ids.items()
        }
        special_tokens = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

    def _packed_ids(self, segments: list[str]) -> list[bytes]:
        """Encode segments that contain no special tokens, looking up each distinct word once."""
        words = self._splitter.split(segments)
        dict_encoded = words.values.dictionary_encode()
        packed_ids = map(
            self._word_ids.__getitem__, dict_encoded.dictionary.to_pylist()
        )
        word_ids = pa.array(list(packed_ids), pa.binary()).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, word_ids), b""
        ).to_pylist()

    def encode(self, texts: list[str]) -> pa.ListArray:
        split_texts = [self._specials.split(text) for text in texts]
        segment_ids = iter(
            self._packed_ids([part for parts in split_texts for part in parts[::2]])
        )
        packed_ids = [
            next(segment_ids)
            + b"".join(
                self._special_ids[token] + next(segment_ids) for token in parts[1::2]
            )
            for parts in split_texts
        ]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // _ID_BYTES
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array | list[str]:
        labels = pa.ListArray.from_arrays(ids.offsets, self._labels.take(ids.values))
        if self._vocabulary.decodes_bytes:
            return [
                decode_token_text(joined)
                for joined in pc.binary_join(labels, "").to_pylist()
            ]
        return pc.binary_join(labels, " ")


@lru_cache(maxsize=1)
def _compile_codec(file_text: str) -> _Codec:
    return _Codec(json.loads(file_text))


class BpeTokenizer:
    """A byte-level BPE tokenizer whose ids and decoded text match the ``tokenizers`` library.

    ``path`` is the tokenizer JSON file on the driver. The file is broadcast, and each worker
    compiles its merges into a :class:`MergeAutomaton` once. Special tokens in the input are
    recognised, but none are added. No truncation or padding is applied, regardless of text length.

    Each input row produces one output row, including duplicates and rows with a null id. Empty
    input produces empty output. Null text is treated as an empty string. Extra columns are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        file_text = Path(path).read_text(encoding="utf-8")
        self._n_ids = len(Vocabulary(json.loads(file_text)).labels)
        self._file_text = spark.sparkContext.broadcast(file_text)

    def encode(self, documents_df: DataFrame) -> DataFrame:
        """Tokenize ``text`` and return ``doc_id`` and the token ``ids``."""

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], _compile_codec(self._file_text.value).encode(
                decode_texts(batch["text"])
            )

        return map_batches(
            select_id_and_bytes(documents_df),
            encode_batch,
            "doc_id bigint, ids array<int>",
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids`` and return ``doc_id`` and ``text``, skipping null and unknown token ids.

        Token labels are decoded as bytes if the tokenizer file has a byte-level decoder.
        Otherwise they are joined unchanged, separated by spaces.
        """

        def decode_batch(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], _compile_codec(self._file_text.value).decode(
                batch["ids"]
            )

        valid_ids = F.filter(
            "ids", lambda token_id: token_id.between(0, self._n_ids - 1)
        )
        ids = F.coalesce(valid_ids, F.array()).cast("array<int>").alias("ids")
        ids_df = encoded_df.select(F.col("doc_id").cast("bigint"), ids)
        return map_batches(ids_df, decode_batch, "doc_id bigint, text string")

    def round_trip(self, documents_df: DataFrame) -> DataFrame:
        """Encode and decode in the same task, returning ``doc_id``, ``ids`` and decoded ``text``."""

        def round_trip_batch(batch: pa.RecordBatch) -> Columns:
            codec = _compile_codec(self._file_text.value)
            ids = codec.encode(decode_texts(batch["text"]))
            return batch["doc_id"], ids, codec.decode(ids)

        schema = "doc_id bigint, ids array<int>, text string"
        return map_batches(select_id_and_bytes(documents_df), round_trip_batch, schema)
