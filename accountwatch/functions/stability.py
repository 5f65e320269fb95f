"""The population stability index (PSI) and how to read it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A share is raised to this floor so that an empty bin has a finite logarithm.
SHARE_FLOOR = 1e-6

# The indices from which drift counts as moderate and as high.
MODERATE_PSI = 0.10
HIGH_PSI = 0.25

# Numbers are binned by the baseline's deciles unless another number of bins is asked for.
DEFAULT_BINS = 10

# Reports show a null category under this name.
MISSING_CATEGORY = "missing"


def psi_term(reference_share: Column, current_share: Column) -> Column:
    """What one bin or category adds to the index."""
    floor = F.lit(SHARE_FLOOR)
    before = F.greatest(reference_share, floor)
    after = F.greatest(current_share, floor)
    return (after - before) * F.log(after / before)


def severity(psi: str) -> Column:
    """'low', 'moderate' or 'high'."""
    return F.expr(
        f"CASE WHEN {psi} >= {HIGH_PSI}D THEN 'high' WHEN {psi} >= {MODERATE_PSI}D THEN 'moderate' ELSE 'low' END"
    )


def bin_number(value: str, edges: str, bins: int) -> Column:
    """The bin of a value, from 0, given the ascending inner edges of at most ``bins`` bins.

    Bins hold their upper edge, and null has no bin. The binary search is spelled out so that it compiles.
    """

    def search(first: int, last: int) -> str:
        if first == last:
            return str(first)
        middle = (first + last) // 2
        return f"if({value} > get({edges}, {middle}), {search(middle + 1, last)}, {search(first, middle)})"

    return F.expr(f"if({value} IS NULL, null, {search(0, bins - 1)})")


def category_label(value: str) -> Column:
    """The value as text, with null as 'missing'."""
    return F.expr(f"coalesce(string({value}), '{MISSING_CATEGORY}')")
