"""General numeric expressions. Arguments of type ``str`` are SQL expressions, usually just column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def finite(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs(double({value})) < double('inf'), {value}, null)")


def share(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-margin))


def round_fast(value: str, decimals: int) -> Column:
    """Round half to even in floating point, avoiding the BigDecimal that Spark's ``round`` allocates per row."""
    scale = 10**decimals
    precision_limit = 2**_DOUBLE_BITS // scale
    return F.expr(
        f"if(abs({value}) < {precision_limit}D, rint(({value}) * {scale}D) / {scale}D, {value})"
    )


def round_to_significant_bits(value: str, bits: int) -> Column:
    """Round a double to ``bits`` significant bits using Veltkamp splitting.

    The rounding is monotonic, so it can bucket values without knowing their distribution. There are
    ``2 ** (bits - 1)`` buckets between consecutive powers of two.
    """
    scaled = f"({value}) * {2 ** (_DOUBLE_BITS - bits) + 1}D"
    return F.expr(f"nanvl({scaled} - ({scaled} - ({value})), {scaled})")


def random_sort_key(key: str, seed: int) -> Column:
    """Hash the key and seed into a 64-bit sort key that is deterministic across retries and repartitioning."""
    return F.expr(f"xxhash64({seed:d}L, {key})")


def uniform(key: str, seed: int, stream: int) -> Column:
    """Return a deterministic uniform sample from [0, 1). Streams with the same key and seed are independent."""
    hash_expr = f"xxhash64({seed:d}L, {key}, {stream:d})"
    return F.expr(
        f"shiftrightunsigned({hash_expr}, {64 - _DOUBLE_BITS}) / {2**_DOUBLE_BITS}D"
    )
