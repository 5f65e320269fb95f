"""Safe formatting of SQL identifiers and literals.

Large expressions, such as a model with one term per category, are passed to Spark as a single SQL string because
building them with the Column API costs one JVM call per operator.
"""


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any it contains."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a finite value as a full-precision SQL double literal."""
    return f"({float(value)!r}D)"


def sql_text(value: str) -> str:
    """Hex-encode a string as SQL so the parser does not interpret quotes, backslashes or ``${...}`` in the data."""
    return f"string(X'{value.encode().hex()}')"
