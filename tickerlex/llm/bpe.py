"""Byte-pair encoding and decoding of a text column, with ids matching the tokenizers library.

Token ids are stored as one binary value per text, packed as little-endian unsigned 32-bit integers,
the format that training jobs memory-map. No shuffle is needed. The vocabulary is loaded once and
serialized with the tasks, and each task encodes every distinct word only once per slice of texts.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tickerlex.llm.batches import sliced_udf, sanitize_text
from tickerlex.llm.pre_tokens import bare_words, spaced_words
from tickerlex.llm.rank_array import MergeTable
from tickerlex.llm.spans import sizes_to_offsets, flatten, from_binary, to_binary

ID_TYPE = np.dtype("<u4")
_SLICE_BYTES = 2 * 2**20

# Supported (normalizer, pre_tokenizer) configurations, as they appear in a tokenizer file.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_BYTE_LEVEL_CONFIG = (None, {**_BYTE_LEVEL, "use_regex": True})
_WHITESPACE_NORMALIZED_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
)


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from a `tokenizers` JSON file.

    Raises ValueError for unsupported tokenizer configurations.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        preprocessing = (spec["normalizer"], spec["pre_tokenizer"])
        unsupported_options = ("dropout", "ignore_merges", "continuing_subword_prefix")
        unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
        if (
            model["type"] != "BPE"
            or preprocessing not in (_BYTE_LEVEL_CONFIG, _WHITESPACE_NORMALIZED_CONFIG)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in spec["added_tokens"]
                for flag in unsupported_flags
            )
        ):
            raise ValueError(f"{path} is not a supported byte-level BPE tokenizer")
        self._cut = spaced_words if preprocessing == _BYTE_LEVEL_CONFIG else bare_words
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        word_suffix = model["end_of_word_suffix"] or ""
        self._byte_ids = np.array([vocab[symbol] for symbol in alphabet], ID_TYPE)
        self._last_byte_ids = np.array(
            [vocab[symbol + word_suffix] for symbol in alphabet], ID_TYPE
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs])
        )

        byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
        id_to_bytes = {
            n: token.translate(byte_decoder).encode("latin-1")
            for token, n in vocab.items()
        }
        id_to_bytes |= {n: token.encode() for token, n in self._special_ids.items()}
        # Out-of-range ids all map to one extra, empty entry at the end.
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Special token strings in a text map to their own ids."""
        special_pattern = "|".join(
            map(re.escape, sorted(self._special_ids, key=len, reverse=True))
        )
        if (
            not special_pattern
            or not pc.any(pc.match_substring_regex(texts, special_pattern)).as_py()
        ):
            return to_binary(*self._encode_ordinary(texts))
        split_texts = [
            re.split(f"({special_pattern})", text) for text in texts.to_pylist()
        ]
        ids, offsets = self._encode_ordinary(
            pa.array([s for parts in split_texts for s in parts[::2]])
        )
        special_ids = np.array(
            [
                self._special_ids.get(s, -1)
                for p in split_texts
                for s in [*p[1::2], None]
            ]
        )
        ids = np.insert(
            ids, offsets[1:][special_ids >= 0], special_ids[special_ids >= 0]
        )
        offsets += sizes_to_offsets(special_ids >= 0)
        return to_binary(
            ids, offsets[sizes_to_offsets([len(parts[::2]) for parts in split_texts])]
        )

    def decode(self, encoded: pa.Array) -> pa.Array:
        ids, offsets = from_binary(encoded, ID_TYPE)
        data, token_offsets = flatten(
            self._spellings.take(ids.clip(max=len(self._spellings) - 1))
        )
        texts = to_binary(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_ordinary(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, text_offsets = self._cut(texts)
        words = words.dictionary_encode()
        data, offsets = flatten(words.dictionary)
        byte_ids = self._byte_ids[data]
        last_positions = offsets[1:] - 1
        byte_ids[last_positions] = self._last_byte_ids[data[last_positions]]
        encoded_words = to_binary(*self._merges.merge(byte_ids, offsets))
        ids, word_offsets = from_binary(encoded_words.take(words.indices), ID_TYPE)
        return ids, word_offsets[text_offsets]


def encode(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text"
) -> DataFrame:
    """Add or replace the `ids` column with the token ids of each text, without truncation.

    Null and empty texts produce no ids, and no BOS or EOS token is added. Rows are encoded
    independently, so duplicates, nulls in other columns and empty inputs pass through. When merge
    ranks tie, the leftmost pair is merged first.
    """
    encode_udf = sliced_udf(tokenizer.encode, "binary", _SLICE_BYTES)
    return docs.withColumn("ids", encode_udf(sanitize_text(text)))


def decode(
    docs: DataFrame, tokenizer: BytePairTokenizer, ids: str = "ids"
) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from `ids`.

    Special tokens and end-of-word suffixes are emitted literally, unknown ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD. Null ids decode to an empty string.
    """
    decode_udf = sliced_udf(tokenizer.decode, "string")
    return docs.withColumn("decoded", decode_udf(coalesce(ids, lit(b""))))


def round_trip(
    docs: DataFrame, tokenizer: BytePairTokenizer, text: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode` with a single data exchange between Spark and Python."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    result = sliced_udf(encode_and_decode, "ids binary, decoded string", _SLICE_BYTES)(
        sanitize_text(text)
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    substitutes = map(chr, range(256, 512))
    visible_mask = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return [
        chr(byte) if is_visible else next(substitutes)
        for byte, is_visible in enumerate(visible_mask)
    ]
