"""Parsing of byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

_BYTE_VALUES = 256
# Printable bytes map to their own code points in a token. The rest are mapped from U+0100 upwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(_BYTE_VALUES)) - set(_PRINTABLE))
_CODE_POINT_TO_BYTE = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
    enumerate(_UNPRINTABLE, start=0x100)
)


def decode_token_text(tokens: str) -> str:
    """Decode byte-level token characters to text, replacing invalid UTF-8 with U+FFFD."""
    return (
        tokens.translate(_CODE_POINT_TO_BYTE)
        .encode("latin-1", "replace")
        .decode(errors="replace")
    )


def _require_supported(supported: object, feature: str) -> None:
    if not supported:
        raise ValueError(f"unsupported tokenizer file: {feature}")


class Vocabulary:
    """The tokens of a BPE model, indexed with base symbols first and then in merge order.

    The base symbols are the bytes, plus their word-final variants if the model marks word ends.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        _require_supported(
            model.get("type") == "BPE" and not any(map(model.get, options)),
            "no plain BPE",
        )
        flags = ("single_word", "lstrip", "rstrip")
        _require_supported(
            not any(token[flag] for token in added_tokens for flag in flags),
            "padded special tokens",
        )
        suffix = model["end_of_word_suffix"]
        tokens = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        tokens += [token + suffix for token in tokens] if suffix else []
        self.n_symbols = len(tokens)
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        tokens += [left + right for left, right in pairs]
        token_to_index = {token: index for index, token in enumerate(tokens)}
        _require_supported(
            len(token_to_index) == len(tokens), "two merges that make the same token"
        )
        self.merges = [
            (token_to_index[left], token_to_index[right]) for left, right in pairs
        ]
        indexed_merges = enumerate(self.merges, start=self.n_symbols)
        _require_supported(
            all(max(pair) < index for index, pair in indexed_merges),
            "merges out of order",
        )
        self.ids = [model["vocab"][token] for token in tokens]
        self.special_ids = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self.special_ids).items()
        }
        self.labels = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        decoder = definition["decoder"]
        _require_supported(
            decoder is None or decoder["type"] == "ByteLevel",
            "a decoder of another kind",
        )
        self.decodes_bytes = decoder is not None

    def symbols(self, word: str) -> str:
        """Encode a non-empty word as base symbols, one character per symbol."""
        byte_chars = word.encode().decode("latin-1")
        return byte_chars[:-1] + chr(
            ord(byte_chars[-1]) + self.n_symbols - _BYTE_VALUES
        )
