"""Numeric line-level features that apply to any whitespace-delimited language."""

import unicodedata

import numpy as np
import pyarrow as pa

from tickerlex.llm.spans import (
    classify_bytes,
    count_pairs,
    flatten,
    hash_spans,
    offsets_to_group_ids,
    find_runs,
)

N_FEATURES = 26

_N_CHAR_CLASSES = 7
_SPACE, _LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(_N_CHAR_CLASSES)
_SHORT_WORD_BYTES = 3


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (feature matrix, byte lengths, per-text line offsets) for the non-blank lines."""
    data, offsets = flatten(texts)
    char_classes = classify_bytes(data, _classify_char)
    word_starts, word_ends = find_runs(char_classes != _SPACE, offsets)
    line_breaks = np.concatenate([offsets, np.flatnonzero(data == ord("\n"))])
    line_offsets = np.unique(np.searchsorted(word_starts, line_breaks))
    starts = word_starts[line_offsets[:-1]]
    ends = word_ends[line_offsets[1:] - 1]
    lengths = ends - starts
    n_words = np.diff(line_offsets)
    line_ids = offsets_to_group_ids(line_offsets)

    def compute_byte_ratio(char_class: int) -> np.ndarray:
        positions = np.flatnonzero(char_classes == char_class)
        return (
            np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
        ) / lengths

    def compute_word_ratio(matching_line_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matching_line_ids, minlength=len(starts)) / n_words

    hashes = hash_spans(data, word_starts, word_ends).astype(np.uint32)
    ratios = [
        *map(compute_byte_ratio, (_UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL)),
        compute_word_ratio(line_ids[word_ends - word_starts <= _SHORT_WORD_BYTES]),
        compute_word_ratio(line_ids[char_classes[word_starts] == _SYMBOL]),
        compute_word_ratio(line_ids[char_classes[word_ends - 1] == _SYMBOL]),
        compute_word_ratio(
            line_ids[1:][(hashes[1:] == hashes[:-1]) & (line_ids[1:] == line_ids[:-1])]
        ),
        1 - compute_word_ratio(count_pairs(line_ids, hashes)[0]),
    ]
    features = [
        *ratios,
        *np.sqrt(ratios),
        np.log(lengths) / 8,
        np.log(lengths / n_words) / 2,
        1 / n_words,
        char_classes[starts] == _UPPER,
        char_classes[ends - 1] == _STOP,
        np.ones(len(starts)),
    ]
    return (
        np.column_stack(features).astype(np.float32),
        lengths,
        np.searchsorted(starts, offsets),
    )


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)[0]
    if character.isspace():
        return _SPACE
    if category in "LM":
        return _UPPER if character.isupper() else _LOWER
    if category == "N":
        return _DIGIT
    if character in ".?。？":
        return _STOP
    return _PAUSE if character in ",;:'\"()-’“”，、" else _SYMBOL
