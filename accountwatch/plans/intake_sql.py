"""DuckDB reference SQL for the intake queries."""

from accountwatch.functions.csv import NULL_TOKENS
from accountwatch.functions.features import DERIVED_FEATURES
from accountwatch.plans.shared_sql import with_derived_features, finite_or_null
from accountwatch.schema import (
    CATEGORICAL_INPUTS,
    CONTINUOUS_INPUTS,
    ID,
    INPUTS,
    NUMERIC_INPUTS,
    REQUIRED_INPUTS,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

_UPLOAD_FILE_CTES = f"""
    split AS (
        SELECT upload_id, line_no, line, CASE WHEN regexp_full_match(text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN list_transform(
            regexp_extract_all(',' || text, ',{_CSV_FIELD_PATTERN}', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END AS fields
        FROM (SELECT *, if(line_no = 1 AND starts_with(line, chr(65279)), line[2:], line) AS text FROM upload_lines)),
    headers AS (
        SELECT upload_id, coalesce(fields, []) AS header,
            list_filter({list(REQUIRED_INPUTS)}, lambda name: NOT list_contains(coalesce(fields, []), name)) AS absent
        FROM split WHERE line_no = 1),
    data_lines AS (SELECT * FROM split JOIN headers USING (upload_id) WHERE line_no > 1 AND line <> '')"""


def _extract_field(column: str) -> str:
    field = f"fields[list_position(header, '{column}')]"
    return f"CASE WHEN NOT list_contains({list(NULL_TOKENS)}, {field}) THEN {field} END"


def _parse_number(expr: str) -> str:
    decimal_pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""CASE WHEN regexp_full_match({expr}, '{decimal_pattern}')
                        THEN coalesce(try_cast(trim({expr}) AS DOUBLE), 'inf'::DOUBLE)
                    WHEN regexp_full_match(lower({expr}), ' *[+-]?inf(inity)? *') THEN 'inf'::DOUBLE END"""


_HAS_INVALID_NUMBER = " OR ".join(
    f"({name} IS NOT NULL AND ({_parse_number(name)}) IS NULL)"
    for name in NUMERIC_INPUTS
)
_PARSED_INPUT_COLUMNS = ", ".join(
    f"CASE WHEN status = 'ok' THEN {finite_or_null(f'({_parse_number(name)})') if name in NUMERIC_INPUTS else name} END AS {name}"
    for name in (ID, *INPUTS)
)

PARSED_UPLOADS = f"""{_UPLOAD_FILE_CTES},
    texts AS (SELECT *, {", ".join(f"{_extract_field(name)} AS {name}" for name in (ID, *INPUTS))} FROM data_lines),
    judged AS (
        SELECT *, CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) > len(header) THEN 'too_many_fields'
                       WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' ELSE 'ok' END AS status
        FROM texts),
    parsed AS (SELECT upload_id, line_no, status, {_PARSED_INPUT_COLUMNS}, header, absent, fields FROM judged)"""

UPLOAD_PARSE = (
    f"WITH {PARSED_UPLOADS} SELECT * EXCLUDE (header, absent, fields) FROM parsed"
)

UPLOAD_FILE_CHECKS = f"""
    WITH {_UPLOAD_FILE_CTES}
    SELECT upload_id, coalesce(n, 0) AS data_lines, coalesce(array_to_string(absent, ', '), '') AS missing_columns,
        list_contains(header, 'customer_id') AS has_id, list_contains(header, 'risk_label') AS has_label,
        CASE WHEN n IS NULL THEN 'empty' WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS verdict
    FROM headers LEFT JOIN (SELECT upload_id, count(*) AS n FROM data_lines GROUP BY ALL) USING (upload_id)"""

TRAINING_DATA_CHECKS = f"""
    WITH {_UPLOAD_FILE_CTES},
    labels AS (SELECT upload_id, line_no, {_extract_field("risk_label")} AS text, {_parse_number("text")} AS label FROM data_lines)
    SELECT upload_id, count(line_no) AS data_lines, count(line_no) - count(text) AS missing_labels,
        count(*) FILTER (label = 0) AS zeros, count(*) FILTER (label = 1) AS ones,
        count(text) - zeros - ones AS other_labels,
        CASE WHEN count(line_no) = 0 THEN 'empty'
             WHEN len(absent) > 0 OR NOT list_contains(header, 'risk_label') THEN 'missing_columns'
             WHEN missing_labels > 0 THEN 'missing_labels'
             WHEN other_labels > 0 OR zeros = 0 OR ones = 0 THEN 'not_binary' ELSE 'ok' END AS verdict
    FROM headers LEFT JOIN labels USING (upload_id) GROUP BY upload_id, header, absent"""

_DEFAULTED_COLUMNS = ", ".join(
    f"if(list_contains(absent, '{name}'), 'unknown', {name}) AS {name}"
    for name in CATEGORICAL_INPUTS
)

UPLOAD_COLUMN_COMPLETION = f"""
    WITH {PARSED_UPLOADS}
    SELECT upload_id, line_no, len(absent)::INT AS completed_columns, {_DEFAULTED_COLUMNS}, {", ".join(DERIVED_FEATURES)}
    FROM {with_derived_features("parsed")} WHERE status = 'ok'"""

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT {source} AS source, '{name}' AS column_name, count(*) AS row_count,
        count(*) - count({name}) AS null_rows,
            count(*) FILTER ({f"NOT isfinite({name})" if name in CONTINUOUS_INPUTS else "false"}) AS non_finite_rows,
            (null_rows + non_finite_rows) / row_count AS missing_share
        FROM {table} GROUP BY 1"""
    for source, table in (
        ("'reference'", "account_snapshots"),
        ("batch_date::VARCHAR", "scoring_batches"),
    )
    for name in (ID, *INPUTS)
)

_RENEWAL_STATUS = """CASE WHEN renewal_due_days > 120 THEN 'not_due' WHEN renewal_due_days > 45 THEN 'upcoming'
                          WHEN renewal_due_days >= 0 THEN 'due_soon' WHEN renewal_due_days < 0 THEN 'overdue' END"""

RENEWAL_STATUS_AUDIT = f"""
    SELECT batch_date, coalesce(renewal_status, 'missing') AS stored_status,
        coalesce({_RENEWAL_STATUS}, 'missing') AS derived_status, count(*) AS row_count,
        stored_status = derived_status AS agrees
    FROM scoring_batches GROUP BY 1, 2, 3"""


def _ticket_measures(as_of: str) -> str:
    return f"""
        SELECT customer_id, count(*) AS support_ticket_count,
            avg(date_diff('microsecond', opened_at, responded_at) / 3.6e9) FILTER (responded_at >= opened_at)
                AS avg_response_time_hours,
            avg(date_diff('microsecond', opened_at, resolved_at) / 3.6e9) FILTER (resolved_at >= opened_at)
                AS avg_resolution_time_hours,
            avg(rating) AS satisfaction_score, coalesce(sum(failed_contacts), 0)::BIGINT AS failed_interactions,
            count(*) FILTER (escalated) AS previous_escalations,
            count(*) FILTER (severity = 'low') AS severity_low_count,
            count(*) FILTER (severity = 'medium') AS severity_medium_count,
            count(*) FILTER (severity = 'high') AS severity_high_count,
            count(*) FILTER (severity = 'critical') AS severity_critical_count
        FROM (SELECT * FROM support_tickets WHERE updated_at < TIMESTAMP '{as_of}'
              QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC) = 1)
        WHERE customer_id IS NOT NULL GROUP BY customer_id"""


TICKET_MEASURES = _ticket_measures("infinity")

ACCOUNT_SNAPSHOT_ASSEMBLY = f"""
    SELECT customer_id,
        CASE WHEN started_on IS NOT NULL THEN greatest(floor((DATE '2025-03-31' - started_on) / 30), 1)::INT END
            AS account_age_months,
        {finite_or_null("monthly_spend")} AS monthly_spend, contract_type, region, customer_segment,
        {finite_or_null("product_usage_score")} AS product_usage_score,
        (renewal_on - DATE '2025-03-31')::INT AS renewal_due_days, {_RENEWAL_STATUS} AS renewal_status,
        coalesce(support_ticket_count, 0) AS support_ticket_count,
        avg_response_time_hours, avg_resolution_time_hours, satisfaction_score,
        coalesce(COLUMNS('^(failed|previous|severity)_.*'), 0) AS "\\0"
    FROM (SELECT * FROM account_contracts WHERE changed_at < TIMESTAMP '2025-03-31'
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC) = 1)
    LEFT JOIN ({_ticket_measures("2025-03-31")}) USING (customer_id)"""
