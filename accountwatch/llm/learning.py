"""Shared text classifier utilities: bounded sampling of labelled documents and the sigmoid function."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.operators.lookup import Lookup
from accountwatch.operators.ordering import latest_per_key
from accountwatch.sources.workspace import checkpoint


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return a uniform sample of up to ``max_rows`` labelled documents with their full ``text`` and binary ``label``.

    The random ``draw`` column is a reproducible sort key. Labels other than 0 or 1 and labels with no matching
    document are ignored. A document with several labels uses the maximum, and documents are deduplicated by ID.
    """
    if max_rows < 1:
        raise ValueError(f"A sample needs at least one row, but may have {max_rows}")
    valid_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("double").alias("label")
    ).where("label IN (0, 1)")
    matched = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents, "doc_id", "left_semi")
    )
    hashed = Lookup.of(
        matched.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    ).frame
    total = hashed.count()

    # Pre-filter so that each task does not send its own top max_rows to the single task that applies the limit.
    candidates = hashed.where(
        (F.col("draw") / 2.0**64 + 0.5) * total <= 2 * max_rows + 100
    )
    sampled = F.broadcast(
        checkpoint(candidates.orderBy("draw", "doc_id").limit(max_rows))
    )
    deduplicated = latest_per_key(
        documents.select("doc_id", "text").join(sampled, "doc_id"), ["doc_id"], ["text"]
    )
    return deduplicated.select("draw", "label", "text")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
