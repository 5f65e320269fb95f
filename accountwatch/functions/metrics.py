"""Expressions for confusion matrix counts and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountwatch.functions.literals import sql_double
from accountwatch.functions.numeric import share
from accountwatch.schema import LABEL, PROBABILITY

DEFAULT_THRESHOLD = 0.5
METRIC_DECIMALS = 6
CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def confusion_conditions(threshold: float = DEFAULT_THRESHOLD) -> dict[str, str]:
    """Return the SQL predicate for each confusion matrix cell. A probability equal to the threshold is positive."""
    predicted_positive = f"{PROBABILITY} >= {sql_double(threshold)}"
    predicted_negative = f"{PROBABILITY} < {sql_double(threshold)}"
    return {
        "tp": f"{predicted_positive} AND {LABEL} = 1",
        "fp": f"{predicted_positive} AND {LABEL} = 0",
        "fn": f"{predicted_negative} AND {LABEL} = 1",
        "tn": f"{predicted_negative} AND {LABEL} = 0",
    }


def classification_metrics(prefix: str = "") -> dict[str, Column]:
    """Compute accuracy, precision, recall and F1 from confusion counts, using 0 where undefined.

    ``prefix`` applies to both the input and output column names.
    """
    tp, fp, fn, tn = (prefix + cell for cell in CONFUSION_CELLS)
    return {
        f"{prefix}accuracy": share(f"{tp} + {tn}", f"{tp} + {fp} + {fn} + {tn}"),
        f"{prefix}precision": share(tp, f"{tp} + {fp}"),
        f"{prefix}recall": share(tp, f"{tp} + {fn}"),
        f"{prefix}f1": share(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def round_metrics(metrics: dict[str, Column]) -> dict[str, Column]:
    """Round metrics to six decimal places (half to even) for reporting and comparison."""
    return {name: F.bround(metric, METRIC_DECIMALS) for name, metric in metrics.items()}


def floor_thousandths(probability: str) -> Column:
    """Return the largest integer k with ``k / 1000 <= probability``.

    Plain ``floor(1000 * p)`` can be off by one at a boundary.
    """
    nearest = f"rint({probability} * 1000)"
    return F.expr(f"int({nearest}) - if({probability} < {nearest} / 1000, 1, 0)")
