"""Pre-tokenization: splitting texts into the words within which BPE merges are applied.

Both common split patterns depend only on character class (letter, digit, whitespace or other), so a
whole batch can be split with a few vectorized comparisons. Each distinct character is classified by
the tokenizers library, whose Unicode tables may differ from Python's.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import normalizers, pre_tokenizers

from tickerlex.llm.spans import classify_bytes, flatten, to_binary

_OTHER, _LETTER, _DIGIT, _SPACE = range(4)
# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def spaced_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into runs of one character class, each with at most one leading space attached.

    Returns (words, per-text word offsets).
    """
    data, offsets = flatten(texts)
    char_classes = classify_bytes(data, _classify_char)
    is_word_start, is_text_start = _find_class_boundaries(char_classes, offsets)
    after_space = (
        np.flatnonzero(
            is_word_start[1:] & ~is_text_start[1:] & (char_classes == _SPACE)
        )
        + 1
    )
    last_space = after_space - 1
    while (is_continuation := _is_continuation_byte(data[last_space])).any():
        last_space -= is_continuation
    is_word_start[last_space] = True
    is_word_start[after_space] = data[last_space] != ord(" ")
    _split_contractions(data, is_word_start, is_text_start)
    starts = np.flatnonzero(is_word_start)
    return to_binary(data, starts), np.searchsorted(starts, offsets)


def bare_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split lowercased texts into runs of one character class, dropping whitespace.

    Each digit is a separate word. Returns (words, per-text word offsets).
    """
    data, offsets = flatten(_normalize_and_lowercase(texts))
    char_classes = classify_bytes(data, _classify_char)
    is_word_start, is_text_start = _find_class_boundaries(char_classes, offsets)
    is_word_start[:-1] |= (char_classes == _DIGIT) & ~_is_continuation_byte(data)
    _split_contractions(data, is_word_start, is_text_start)
    starts = np.flatnonzero(is_word_start)
    is_word = char_classes[starts[:-1]] != _SPACE
    return to_binary(data, starts).filter(is_word), np.searchsorted(
        starts[:-1][is_word], offsets
    )


def _classify_char(character: str) -> int:
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_OTHER, "!")):
        if len(pre_tokenize(example + character)) == 1:
            return char_class
    return _SPACE


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


def _find_class_boundaries(
    char_classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks of word starts and text starts. The end position is set in both."""
    is_text_start = np.zeros(len(char_classes) + 1, bool)
    is_text_start[offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    return is_word_start, is_text_start


def _split_contractions(
    data: np.ndarray, is_word_start: np.ndarray, is_text_start: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_word_start[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True


def _normalize_and_lowercase(texts: pa.Array) -> pa.Array:
    """Apply NFC and lowercase, using Arrow for texts where it matches the tokenizers library."""
    normalize = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str

    def needs_fallback(character: str) -> bool:
        may_compose = unicodedata.category(character) in ("Mn", "Mc", "Cn")
        is_jamo = 0x1100 <= ord(character) <= 0x11FF
        return (
            may_compose
            or is_jamo
            or normalize(character) != pc.utf8_lower(character).as_py()
        )

    data, offsets = flatten(texts)
    positions = np.flatnonzero(classify_bytes(data, needs_fallback))
    fallback_mask = pa.array(np.diff(np.searchsorted(positions, offsets)) > 0)
    normalized = pa.array(
        map(normalize, texts.filter(fallback_mask).to_pylist()), texts.type
    )
    return pc.replace_with_mask(pc.utf8_lower(texts), fallback_mask, normalized)
