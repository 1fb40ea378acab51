"""NumPy helpers for processing a batch of texts as one contiguous byte buffer.

As in Arrow, `offsets` holds the n + 1 positions that split a flat array into n consecutive groups.
"""

import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each group of `values` as an Arrow binary value without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(values: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary array to flat `dtype` values and offsets. Inverse of `to_binary`."""
    data, offsets = flatten(values)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    positions = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    positions += np.arange(len(positions))
    return positions


def classify_bytes(data: np.ndarray, classify_char: Callable[[str], int]) -> np.ndarray:
    """Label each UTF-8 byte with its character's class, classifying each distinct character once."""
    ascii_classes = bytes(classify_char(chr(code)) for code in range(128))
    classes = np.frombuffer(
        bytearray(data).translate(ascii_classes + bytes(128)), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 128)
    if len(non_ascii):
        codes = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_codes = np.flatnonzero(np.bincount(codes))
        lookup = np.zeros(unique_codes[-1] + 1, np.uint8)
        lookup[unique_codes] = [classify_char(chr(code)) for code in unique_codes]
        classes[non_ascii] = np.repeat(
            lookup[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
        )
    return classes


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to uint64 values in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        counts = (sizes[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, counts)
        byte_pos = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_hashes = mix64(
            blocks[starts[span_idx] + byte_pos]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - byte_pos, 8)]
        )
        tail_hashes += byte_pos.astype(np.uint64) * _GOLDEN_RATIO
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_hashes), sizes_to_offsets(counts)[:-1]
        )
    return hashes + sizes.astype(np.uint64) * _GOLDEN_RATIO


def find_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts into lowercased runs of letters, marks and digits.

    Returns (bytes, term starts, term ends, per-text term offsets).
    """
    data, offsets = flatten(pc.utf8_lower(texts))
    is_term_byte = classify_bytes(
        data, lambda char: unicodedata.category(char)[0] in "LMN"
    )
    starts, ends = find_runs(is_term_byte.view(bool), offsets)
    return data, starts, ends, np.searchsorted(starts, offsets)


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (major, minor) pairs of 32-bit integers and their counts."""
    pairs, counts = np.unique(major.astype(np.int64) << 32 | minor, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
