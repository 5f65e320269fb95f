"""Input validation that fails a job with a clear message before it writes any output."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from accountwatch.schema import LABEL, REQUIRED_INPUTS


class InvalidDataError(ValueError):
    """Raised when an input exists but fails validation."""


class LabelCounts(NamedTuple):
    """Row counts for the negative (0) and positive (1) classes."""

    negatives: int
    positives: int

    @property
    def rows(self) -> int:
        return self.negatives + self.positives


def require_columns(
    columns: Sequence[str], required: Sequence[str], dataset_name: str
) -> None:
    """Raise a single ``InvalidDataError`` listing any required columns that are missing."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise InvalidDataError(
            f"{dataset_name} lacks required columns: {', '.join(missing)}"
        )


def require_rows(df: DataFrame, dataset_name: str) -> None:
    """Raise ``InvalidDataError`` if the DataFrame is empty."""
    if df.isEmpty():
        raise InvalidDataError(f"{dataset_name} is empty")


def require_probability(value: float, name: str) -> None:
    """Raise ``ValueError`` unless the value is between 0 and 1, inclusive."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, but is {value}")


def check_training_data(
    accounts: DataFrame, dataset_name: str = "Training data"
) -> LabelCounts:
    """Require all feature columns and a non-null 0/1 label with both classes. Scans only the label column, once."""
    require_columns(accounts.columns, (*REQUIRED_INPUTS, LABEL), dataset_name)
    total, labelled, negatives, positives = accounts.selectExpr(
        "count(*)",
        f"count({LABEL})",
        f"count_if({LABEL} = 0)",
        f"count_if({LABEL} = 1)",
    ).first()
    if total == 0:
        raise InvalidDataError(f"{dataset_name} is empty")
    if labelled < total:
        raise InvalidDataError(
            f"{dataset_name} has no {LABEL} in {total - labelled} of {total} rows"
        )
    if negatives + positives < total:
        raise InvalidDataError(
            f"{dataset_name} has a {LABEL} other than 0 or 1 in {total - negatives - positives} rows"
        )
    if not negatives or not positives:
        raise InvalidDataError(f"{dataset_name} has only one class of {LABEL}")
    return LabelCounts(negatives, positives)
