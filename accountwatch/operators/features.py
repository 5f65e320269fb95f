"""Clean account rows and derive their risk features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.features import derived_features
from accountwatch.functions.literals import quote_identifier
from accountwatch.functions.numeric import finite
from accountwatch.schema import INPUT_TYPES

# Default value for a categorical input column that is missing from a file entirely.
UNKNOWN_CATEGORY = "unknown"


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so that missing values have a single representation."""
    cleaned_cols = {
        name: finite(quote_identifier(name))
        for name, dtype in df.dtypes
        if dtype in ("double", "float")
    }
    return df.withColumns(cleaned_cols) if cleaned_cols else df


def complete_inputs(accounts_df: DataFrame) -> DataFrame:
    """Add missing input columns, defaulting numeric ones to null and categorical ones to 'unknown'."""
    existing_cols = set(accounts_df.columns)
    missing_cols = {
        name: F.lit(UNKNOWN_CATEGORY if dtype == "string" else None).cast(dtype)
        for name, dtype in INPUT_TYPES.items()
        if name not in existing_cols
    }
    return accounts_df.withColumns(missing_cols) if missing_cols else accounts_df


def add_features(accounts_df: DataFrame) -> DataFrame:
    """Clean the inputs, then add any missing input columns and the nine derived features. Nothing is imputed."""
    return complete_inputs(null_non_finite(accounts_df)).withColumns(derived_features())
