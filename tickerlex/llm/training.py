"""Shared classifier training utilities: bounded sampling of labelled data and an Adam optimiser."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from tickerlex.llm.batches import sliced_udf, sanitize_text
from tickerlex.llm.spans import sizes_to_offsets
from tickerlex.runtime.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most `max_rows` labelled texts and `max_bytes` of features."""

    max_rows: int = 20_000
    max_bytes: int = 48 * 2**20


def draw_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[[pa.Array], pa.Array],
    feature_dtype,
    limits: SampleLimits,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draw a hash-based sample and return (features, per-text offsets, labels).

    `docs` has `doc_id` and `text`, and `labels` has `doc_id` and `label`. Labels other than 0 and 1
    are ignored. Identical texts are deduplicated and their labels averaged.
    """
    sampled_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(limits.max_rows)
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            docs.select("doc_id", sanitize_text("text").alias("text"))
            .join(broadcast(sampled_labels), "doc_id")
            .select(
                monotonically_increasing_id().alias("row"),
                xxhash64("text").alias("key"),
                "label",
                sliced_udf(featurize, "binary")("text").alias("features"),
            )
        )
        sample_metadata = (
            examples.groupBy("key", length("features").alias("size"))
            .agg(F.min("row").alias("row"), avg("label").alias("label"))
            .orderBy("key")
            .limit(limits.max_rows)
            .toArrow()
        )
        sample_metadata = sample_metadata.filter(
            np.cumsum(sample_metadata["size"]) <= limits.max_bytes
        )
        row_ids = docs.sparkSession.createDataFrame(sample_metadata.select(["row"]))
        sampled_examples = examples.join(broadcast(row_ids), "row").select(
            "row", "features"
        )
        features = _gather_features(
            sampled_examples.toArrow(), sample_metadata["row"], feature_dtype
        )
    pa.default_memory_pool().release_unused()
    return *features, sample_metadata["label"].to_numpy()


def minimize(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rates: Sequence[float],
) -> None:
    """Update `parameters` in place with Adam, decaying the learning `rates` linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        rate_scale = (
            (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment, rate in zip(
            parameters, compute_gradients(), first_moments, second_moments, rates
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= (
                rate * rate_scale * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _gather_features(
    examples: pa.Table, row_ids: pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated `features` of `row_ids` and their offsets, copying only once."""
    indices = pc.index_in(row_ids, examples["row"]).to_pylist()
    parts = [
        np.frombuffer(examples["features"][index].as_buffer(), dtype)
        for index in indices
    ]
    return np.concatenate([np.empty(0, dtype), *parts]), sizes_to_offsets(
        list(map(len, parts))
    )
