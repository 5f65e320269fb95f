"""A fitted risk model as plain data: terms, an intercept and, for tree models, nodes."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa

from accountwatch.functions.metrics import DEFAULT_THRESHOLD
from accountwatch.schema import CATEGORICAL_INPUTS

LINEAR = "linear"
FOREST = "forest"
BOOSTED = "boosted"
TREE_KINDS = (FOREST, BOOSTED)

# A model that is stored and served externally, so only its metrics are available.
EXTERNAL = "external"

NODE_ORDER = [("tree_no", "ascending"), ("node_no", "ascending")]

Metrics = Mapping[str, float | None]


class Term(NamedTuple):
    """One element of the model's input vector, with the value ``(x - center) / scale``.

    For a numeric feature, x is its value. For a categorical feature, x is 1 if it equals ``category``, else 0.
    If the feature is missing, x is imputed with ``fill``.
    """

    term_no: int
    feature: str
    category: str
    fill: float
    center: float
    scale: float
    weight: float = 0.0

    @property
    def is_indicator(self) -> bool:
        return self.feature in CATEGORICAL_INPUTS


@dataclass(frozen=True)
class RiskModel:
    """A fitted risk model. With sigmoid(z) = 1 / (1 + exp(-z)), the predicted probability for each ``kind`` is:

    * linear: sigmoid(intercept + the weighted sum of term values)
    * forest: the mean of the tree outputs
    * boosted: sigmoid(intercept + the sum of the tree outputs)
    """

    name: str | None
    kind: str
    terms: tuple[Term, ...] = ()
    intercept: float = 0.0
    nodes: pa.Table | None = None
    version: int | None = None
    validation_metrics: Metrics | None = None
    test_metrics: Metrics | None = None

    @property
    def threshold(self) -> float:
        """The decision threshold from the test metrics, or the default if none is stored."""
        stored_threshold = (self.test_metrics or {}).get("threshold")
        return DEFAULT_THRESHOLD if stored_threshold is None else stored_threshold

    def fingerprint(self) -> str:
        """Return a SHA-256 digest of all fields that determine the model's predictions."""
        digest = hashlib.sha256(repr((self.kind, self.intercept, self.terms)).encode())
        if self.nodes is not None:
            for column in self.nodes.sort_by(NODE_ORDER).columns:
                digest.update(column.to_numpy().tobytes())
        return digest.hexdigest()
