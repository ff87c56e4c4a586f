"""Shared training utilities for small models: bounded sampling of labelled text and an optimizer."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.tasks import text_bytes
from curbside.operators.frames import union_by_name

# Longer texts are excluded from training but are still scored in full.
MAX_EXAMPLE_BYTES = 16 << 10


@dataclass(frozen=True, eq=False)
class Examples:
    """Training texts as bytes, with boolean labels (True for label 1)."""

    texts: pa.ChunkedArray
    labels: np.ndarray


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, per_class: int
) -> Examples:
    """Sample up to `per_class` texts for each label (0 and 1), selected by a hash of `doc_id`.

    Collects at most `2 * per_class * MAX_EXAMPLE_BYTES` bytes to the driver. Other label values
    and documents labelled both 0 and 1 are ignored.
    """
    labels_by_doc = labels.where(F.col(label_col).cast("int").isin(0, 1)).groupBy(
        "doc_id"
    )
    mean_labels_df = labels_by_doc.agg(
        F.avg(F.col(label_col).cast("int")).alias("label")
    )
    sample_key = F.xxhash64("doc_id")
    sampled_labels_df = union_by_name(
        mean_labels_df.where(f"label = {n}").orderBy(sample_key).limit(per_class)
        for n in (0, 1)
    )
    sample = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .where(F.length("text") <= MAX_EXAMPLE_BYTES)
        .orderBy(sample_key, "text")
        .limit(2 * per_class)
        .toArrow()
    )
    return Examples(sample["text"], sample["label"].to_numpy() == 1)


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay, clipping each weight to its lower bound `floor`."""
    weights = initial_weights.astype(float)
    moment1 = 0.0
    moment2 = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        bias_correction = 1 - 0.9**step
        direction = (
            moment1 / bias_correction / (np.sqrt(moment2 / bias_correction) + 1e-8)
        )
        weights = np.maximum(
            weights - rate * (1 - step / (steps + 1)) * direction, floor
        )
    return weights
