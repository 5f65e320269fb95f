"""Reading fields and numbers from CSV text, inside the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ways in which spreadsheets and data tools spell a missing value.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
_NULL_TOKENS_SQL = ", ".join(f"'{spelling}'" for spelling in NULL_TOKENS)

# Possessive quantifiers keep the matching linear and off the stack, however long a line is.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNCLOSED_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
_DECIMAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER = rf" *+[+-]?+(?:{_DECIMAL}|(?i:inf(?:inity)?+)) *+"


def split_fields(line: str) -> Column:
    """The unquoted fields of one line, or null if the line is ill-quoted.

    A field either has no double quote in it, or stands wholly in double quotes with those inside doubled.
    """
    return F.expr(f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {line} RLIKE r'{_LINE}' THEN transform(
                     regexp_extract_all(',' || {line}, r',({_FIELD})', 1),
                     field -> if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)
                 ) END""")


def has_valid_quoting(line: str) -> Column:
    """Whether ``split_fields`` can read the line."""
    return F.expr(line).rlike(_LINE)


def has_unclosed_quote(line: str) -> Column:
    """Whether the line ends inside a quoted field. A quote in the middle of a field opens none."""
    return F.expr(line).rlike(_UNCLOSED_QUOTE)


def null_if_missing(text: str) -> Column:
    """The text, or null if it is exactly one of the missing-value spellings."""
    return F.expr(f"if({text} IN ({_NULL_TOKENS_SQL}), null, {text})")


def parse_number(text: str) -> Column:
    """A decimal number or an infinity as a double, ignoring spaces around it; null for any other text."""
    return F.expr(
        rf"if({text} RLIKE r'\A{_NUMBER}\z', try_cast({text} AS double), null)"
    )


def all_numeric(texts: Sequence[Column]) -> Column:
    """Whether ``parse_number`` can read every text that is not null. One match for all is twice as fast."""
    joined = F.array_join(F.array(*texts), ",", null_replacement="0")
    return joined.rlike(rf"\A{_NUMBER}(?:,{_NUMBER}){{{len(texts) - 1}}}+\z")
