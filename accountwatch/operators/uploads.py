"""Validate and parse uploaded CSV files, given as rows of ``upload_id``, ``line_no`` and ``line``.

Each file has its own header, which is parsed into the indices of the known columns and joined to the file's lines.
This lets a file of any size be parsed in parallel across the partitions that contain its lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwatch.functions.csv import (
    NULL_TOKENS,
    all_numeric,
    parse_number,
    split_fields,
    null_if_missing,
)
from accountwatch.operators.features import UNKNOWN_CATEGORY, null_non_finite
from accountwatch.operators.lookup import Lookup
from accountwatch.operators.ordering import number_rows
from accountwatch.operators.reshape import prevent_inlining
from accountwatch.schema import (
    CATEGORICAL_INPUTS,
    ID,
    INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    REQUIRED_INPUTS,
)

UPLOAD_ID = "upload_id"

# Array columns holding the names of a file's unrecognised columns and each line's values for them.
EXTRA_COLUMNS = ("extra_names", "extra_values")

# Format of the ids generated for files without an id column.
GENERATED_ID_FORMAT = "UPLOAD-%06d"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_IS_DATA_LINE = "line_no > 1 AND line <> ''"


class Uploads:
    """Validator and parser for any number of uploaded files. Headers are parsed once and reused by every method."""

    def __init__(self, lines: DataFrame) -> None:
        self._lines = lines
        self._headers = Lookup.of(_headers(lines))

    def scoring_checks(self) -> DataFrame:
        """Validate each file for scoring and list any missing columns. The verdict is 'empty', 'missing_columns' or 'ok'."""
        line_counts = self._lines.groupBy(UPLOAD_ID).agg(
            F.expr(f"count_if({_IS_DATA_LINE}) AS data_lines")
        )
        missing_columns_sql = ", ".join(
            f"if(at.{name} IS NULL, '{name}', null)" for name in REQUIRED_INPUTS
        )
        return self._headers.join_to(line_counts, [UPLOAD_ID]).selectExpr(
            UPLOAD_ID,
            "data_lines",
            f"concat_ws(', ', {missing_columns_sql}) AS missing_columns",
            f"at.{ID} IS NOT NULL AS has_id",
            f"at.{LABEL} IS NOT NULL AS has_label",
            "CASE WHEN data_lines = 0 THEN 'empty' WHEN absent > 0 THEN 'missing_columns' ELSE 'ok' END AS verdict",
        )

    def training_checks(self) -> DataFrame:
        """Validate each file for training and count its data lines by label."""
        joined = self._headers.join_to(self._lines, [UPLOAD_ID])
        raw_label = F.when(
            F.expr(f"{_IS_DATA_LINE} AND at.{LABEL} IS NOT NULL"),
            F.get(split_fields("line"), f"at.{LABEL}"),
        )
        labels = joined.withColumn("field", raw_label).withColumn(
            "label", null_if_missing("field")
        )
        has_required_columns = F.expr(
            f"absent = 0 AND at.{LABEL} IS NOT NULL AS complete"
        )
        grouped = labels.withColumn("number", parse_number("label")).groupBy(
            UPLOAD_ID, has_required_columns
        )
        counts = grouped.agg(
            F.expr(f"count_if({_IS_DATA_LINE}) AS data_lines"),
            F.expr(f"count_if({_IS_DATA_LINE}) - count(label) AS missing_labels"),
            F.expr("count_if(number = 0) AS zeros"),
            F.expr("count_if(number = 1) AS ones"),
            F.expr("count(label) - count_if(number = 0 OR number = 1) AS other_labels"),
        )
        verdict = """CASE WHEN data_lines = 0 THEN 'empty'
                          WHEN NOT complete THEN 'missing_columns'
                          WHEN missing_labels > 0 THEN 'missing_labels'
                          WHEN other_labels > 0 OR zeros = 0 OR ones = 0 THEN 'not_binary'
                          ELSE 'ok' END"""
        return counts.withColumn("verdict", F.expr(verdict)).drop("complete")

    def parsed(self) -> DataFrame:
        """Parse each data line into a ``status`` and, when that is 'ok', its id and inputs. Numeric inputs are doubles.

        The error statuses are 'bad_quotes', 'too_many_fields' and 'bad_number'. Columns missing from the header,
        missing trailing fields, null tokens and infinite numbers all become null.
        """
        return _parse(self._data_lines()).select(
            UPLOAD_ID, "line_no", "status", ID, *INPUTS
        )

    def completed(self) -> DataFrame:
        """Return the valid rows of all files, filling categorical columns missing from the header with 'unknown'."""
        valid_rows = _parse(self._data_lines()).where("status = 'ok'")
        category_exprs = (
            f"if(at.{name} IS NULL, '{UNKNOWN_CATEGORY}', {name}) AS {name}"
            for name in CATEGORICAL_INPUTS
        )
        return valid_rows.selectExpr(
            UPLOAD_ID,
            "line_no",
            "absent AS completed_columns",
            *category_exprs,
            *NUMERIC_INPUTS,
        )

    def accepted(self) -> DataFrame:
        """Return ``parsed`` rows for files with all input columns, plus ``EXTRA_COLUMNS`` and the raw ``line`` of invalid rows.

        If a file has no id column, ids are generated from each line's position among the file's data lines.
        """
        lines_with_id = self._data_lines(f"absent = 0 AND at.{ID} IS NOT NULL")
        headers_without_id = self._headers.where(f"absent = 0 AND at.{ID} IS NULL")
        lines_without_id = headers_without_id.join_to(
            self._lines.where(_IS_DATA_LINE), [UPLOAD_ID], "left_semi"
        )
        numbered_lines = headers_without_id.join_to(
            number_rows(lines_without_id, ["line_no"], "position", [UPLOAD_ID]),
            [UPLOAD_ID],
        )
        parsed = _parse(
            lines_with_id.unionByName(numbered_lines, allowMissingColumns=True)
        )
        extra_fields = F.expr("transform(extra_at, place -> get(fields, place))")
        extra_values = F.transform(
            extra_fields, lambda field: F.when(~field.isin(*NULL_TOKENS), field)
        )
        return parsed.withColumn("extra_values", extra_values).selectExpr(
            UPLOAD_ID,
            "line_no",
            "status",
            "if(status = 'ok', null, line) AS line",
            f"if(position IS NULL, {ID}, format_string('{GENERATED_ID_FORMAT}', position)) AS {ID}",
            *INPUTS,
            *EXTRA_COLUMNS,
        )

    def _data_lines(self, header_filter: str = "true") -> DataFrame:
        return self._headers.where(header_filter).join_to(
            self._lines.where(_IS_DATA_LINE), [UPLOAD_ID]
        )


def _headers(lines: DataFrame) -> DataFrame:
    """Parse each header into its column count (``width``), known column indices (``at``) and missing input count (``absent``).

    Indices are zero-based and null for missing columns. Duplicate column names resolve to the first occurrence.
    Unrecognised columns are listed in ``extra_names``, with their indices in ``extra_at``.
    """
    line_without_bom = (
        f"if(startswith(line, '{_BYTE_ORDER_MARK}'), substr(line, 2), line)"
    )
    header_names = lines.where("line_no = 1").select(
        UPLOAD_ID, split_fields(line_without_bom).alias("names")
    )
    known_columns = (ID, *INPUTS, LABEL)
    index_exprs = (
        f"int(nullif(array_position(names, '{name}'), 0)) - 1 AS {name}"
        for name in known_columns
    )
    headers = header_names.selectExpr(
        UPLOAD_ID,
        "nvl(array_size(names), 0) AS width",
        f"struct({', '.join(index_exprs)}) AS at",
        f"array_except(names, array{known_columns}) AS extra_names",
        "transform(extra_names, name -> int(array_position(names, name)) - 1) AS extra_at",
    )
    return headers.withColumn(
        "absent", F.expr(" + ".join(f"int(at.{name} IS NULL)" for name in INPUTS))
    )


def _parse(data_lines: DataFrame) -> DataFrame:
    """Add each line's ``status``, id and inputs."""
    raw_values = {
        name: null_if_missing(f"get(fields, at.{name})") for name in (ID, *INPUTS)
    }
    status = (
        F.when(F.expr("fields IS NULL"), "bad_quotes")
        .when(F.expr("size(fields) > width"), "too_many_fields")
        .when(all_numeric([raw_values[name] for name in NUMERIC_INPUTS]), "ok")
        .otherwise("bad_number")
    )
    with_status = data_lines.withColumn("fields", split_fields("line")).withColumn(
        "status", prevent_inlining(status)
    )
    with_valid_fields = with_status.withColumn(
        "fields", F.expr("if(status = 'ok', fields, null)")
    )
    typed_values = {
        name: raw.try_cast("double") if name in NUMERIC_INPUTS else raw
        for name, raw in raw_values.items()
    }
    return null_non_finite(with_valid_fields.withColumns(typed_values))
