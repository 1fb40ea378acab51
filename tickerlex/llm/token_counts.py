"""Count SentencePiece tokens without encoding whole documents.

A pre-token is a run of spaces plus the word that follows it. Pieces never cross pre-token
boundaries, so a text's token count is the sum of its pre-tokens' piece counts. Pieces are counted
once per distinct pre-token in the corpus and joined to each document's pre-token frequencies.

The join is split in two to avoid skew. The most frequent pre-tokens, which would be hot keys, use
a map-side join against a size-bounded lookup table. The remaining frequencies are shuffled once by
pre-token and joined to their piece counts in the same task that computes those counts.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    inline,
    length,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tickerlex.llm.batches import sliced_udf, iter_slices, sanitize_text
from tickerlex.llm.spans import count_pairs, flatten, offsets_to_group_ids, to_binary
from tickerlex.runtime.scratch import materialize

_SPACE_MARKER = "▁"
_MAX_COMMON_BYTES = 32
_SLICE_BYTES = 4 * 2**20
_FREQUENCIES_SCHEMA = (
    "common_tokens bigint, rare array<struct<pre_token: binary, freq: bigint>>"
)


def count_tokens(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_common: int = 400_000,
) -> DataFrame:
    """Return (`doc_id`, `n_bytes`, `n_tokens`) for each row using a SentencePiece BPE model.

    BOS and EOS tokens are not counted, and special strings such as `<s>` are treated as plain
    text. Null and empty texts have 0 tokens. Duplicate rows and rows with null ids are preserved,
    other columns are ignored, and empty input returns no rows. Raises ValueError if the model
    normalizes its input or has pieces that span words.

    At most `max_common` pre-tokens of up to 32 bytes are sent to every task. This limit affects
    shuffle size only, not the result.
    """
    model = _read_model(model_path)
    texts = docs.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    common = _with_piece_counts(
        _find_common_pre_tokens(texts, max_common), model
    ).toArrow()
    frequencies_udf = sliced_udf(
        partial(_count_pre_tokens, common), _FREQUENCIES_SCHEMA, _SLICE_BYTES
    )
    # Materialize first so that the generated row ids stay stable across task retries.
    doc_counts = materialize(
        texts.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            frequencies_udf("text").alias("counted"),
        ).select("row", "doc_id", "n_bytes", "counted.*")
    )
    rare_tokens = (
        _with_piece_counts(doc_counts.select("row", inline("rare")), model)
        .groupBy("row")
        .agg(expr("sum(freq * n_pieces) AS rare_tokens"))
    )
    return doc_counts.join(rare_tokens, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _read_model(path: str) -> bytes:
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    probe = " A ﬁ  é\t\n "
    preserves_text = processor.normalize(probe) == f" {probe}".replace(
        " ", _SPACE_MARKER
    )
    if not preserves_text or any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
    ):
        raise ValueError(f"the tokens of {path} cannot be counted word by word")
    return model


def _find_common_pre_tokens(texts: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` most frequent pre-tokens, ignoring singletons within each slice."""

    def count_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                pre_tokens, _ = _pre_tokenize(batch["text"][row_slice])
                counts = pa.record_batch(
                    pre_tokens.value_counts().flatten(), ["pre_token", "freq"]
                )
                yield counts.filter(pc.greater(counts["freq"], 1))

    return (
        texts.select("text")
        .mapInArrow(count_repeated, "pre_token binary, freq bigint")
        .filter(length("pre_token") <= _MAX_COMMON_BYTES)
        .groupBy("pre_token")
        .agg(F.sum("freq").alias("freq"))
        .orderBy(desc("freq"), "pre_token")
        .limit(limit)
        .select("pre_token")
    )


def _with_piece_counts(df: DataFrame, model: bytes) -> DataFrame:
    """Repartition by `pre_token` and add `n_pieces`, encoding each distinct value once per batch."""

    def append_piece_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            pre_tokens = batch["pre_token"].dictionary_encode()
            # Strip the leading space, which the model adds back unless the input is empty.
            # A lone space therefore encodes to nothing but must count as one piece.
            distinct = [
                pre_token[1:] for pre_token in pre_tokens.dictionary.to_pylist()
            ]
            counts = [
                len(pieces) or 1 for pieces in processor.encode(distinct, num_threads=1)
            ]
            n_pieces = pa.array(counts, pa.int32()).take(pre_tokens.indices)
            yield batch.append_column("n_pieces", n_pieces)

    schema = StructType([*df.schema]).add("n_pieces", "integer")
    partitioned = df.repartition("pre_token").sortWithinPartitions("pre_token")
    return partitioned.mapInArrow(append_piece_counts, schema)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return (pre-tokens, per-text offsets), adding the model's prefix space to non-empty texts."""
    texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
    prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
    data, offsets = flatten(pc.binary_join_element_wise(prefixes, texts, ""))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return to_binary(data, starts), np.searchsorted(starts, offsets)


def _count_pre_tokens(common: pa.Table, texts: pa.Array) -> pa.Array:
    """Return each text's token count for common pre-tokens and its rare pre-token frequencies."""
    pre_tokens, offsets = _pre_tokenize(texts)
    pre_tokens = pre_tokens.dictionary_encode()
    distinct = pre_tokens.dictionary
    text_idx, pre_token_idx, freq = count_pairs(
        offsets_to_group_ids(offsets), pre_tokens.indices.to_numpy()
    )
    matches = common["n_pieces"].take(pc.index_in(distinct, common["pre_token"]))
    n_pieces = matches.fill_null(0).to_numpy()[pre_token_idx]
    is_rare = n_pieces == 0
    rare = pa.StructArray.from_arrays(
        [distinct.take(pre_token_idx[is_rare]), freq[is_rare]], ["pre_token", "freq"]
    )
    return pa.StructArray.from_arrays(
        [
            np.bincount(text_idx, freq * n_pieces, len(texts)).astype(np.int64),
            pa.ListArray.from_arrays(
                np.searchsorted(text_idx[is_rare], range(len(texts) + 1)), rare
            ),
        ],
        ["common_tokens", "rare"],
    )
