"""DuckDB SQL fragments shared by the ``*_sql`` modules. They favour readability over performance."""

from collections.abc import Sequence

from accountwatch.functions.features import NUMERIC_FEATURES
from accountwatch.schema import CATEGORICAL_INPUTS, CONTINUOUS_INPUTS


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr} END"


def clean_accounts(accounts: str) -> str:
    """Build a subquery that replaces NaN and infinite account inputs with null."""
    replacements = ", ".join(
        f"{finite_or_null(name)} AS {name}" for name in CONTINUOUS_INPUTS
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {accounts})"


def with_derived_features(accounts: str) -> str:
    """Build a subquery that cleans account rows and adds the nine derived features."""
    return f"""(
        SELECT * EXCLUDE (tickets, failed, severe),
            CASE WHEN account_age_months IS NULL THEN 0 ELSE tickets / greatest(account_age_months, 1) END
                AS tickets_per_account_month,
            CASE WHEN monthly_spend IS NULL OR product_usage_score IS NULL THEN 0
                 ELSE monthly_spend / greatest(product_usage_score, 1) END AS spend_per_usage_point,
            CASE WHEN tickets = 0 THEN 0 ELSE coalesce(previous_escalations, 0) / tickets END AS escalation_rate,
            CASE WHEN tickets = 0 THEN 0 ELSE severe / tickets END AS high_severity_ticket_share,
            coalesce(renewal_due_days <= 90, false)::DOUBLE AS renewal_window_flag,
            avg_resolution_time_hours - avg_response_time_hours AS response_resolution_gap,
            tickets + 2 * failed + 3 * coalesce(previous_escalations, 0)::DOUBLE + 1.5 * severe
                AS support_pressure_score,
            coalesce(satisfaction_score <= 3.6 AND product_usage_score < 55, false)::DOUBLE AS poor_experience_flag,
            renewal_window_flag * (tickets + failed) AS renewal_support_pressure
        FROM (
            SELECT *, coalesce(support_ticket_count, 0)::DOUBLE AS tickets,
                coalesce(failed_interactions, 0)::DOUBLE AS failed,
                coalesce(severity_high_count, 0)::DOUBLE + coalesce(severity_critical_count, 0) AS severe
            FROM {clean_accounts(accounts)}))"""


def unpivot_numeric_sql(
    relation: str, columns: Sequence[str], id_columns: str = "1"
) -> str:
    """Unpivot numeric columns into rows of ``id_columns``, ``feature`` and ``x`` (null if not finite)."""
    values = ", ".join(f"({finite_or_null(name)})::DOUBLE" for name in columns)
    return f"(SELECT {id_columns}, unnest({list(columns)}) AS feature, unnest([{values}]) AS x FROM {relation})"


def texts(relation: str, columns: Sequence[str], id_columns: str = "1") -> str:
    """Unpivot string columns into rows of ``id_columns``, ``feature`` and ``category``."""
    values = ", ".join(columns)
    return f"(SELECT {id_columns}, unnest({list(columns)}) AS feature, unnest([{values}]) AS category FROM {relation})"


def band(probability: str, medium: float = 0.35, high: float = 0.65) -> str:
    """Build an expression that maps a probability to its risk band."""
    return f"""CASE WHEN {probability} >= {high} THEN 'high' WHEN {probability} >= {medium} THEN 'medium'
                    WHEN {probability} < {medium} THEN 'low' END"""


ACTION_EXPR = """CASE risk_category WHEN 'high' THEN 'urgent retention/escalation review'
                 WHEN 'medium' THEN 'proactive follow-up' WHEN 'low' THEN 'monitor normally' END"""


def severity(psi: str) -> str:
    """Build an expression that maps a population stability index (PSI) to its drift severity."""
    return f"CASE WHEN {psi} >= 0.25 THEN 'high' WHEN {psi} >= 0.10 THEN 'moderate' ELSE 'low' END"


def correlation(x: str, y: str) -> str:
    """Build a Pearson correlation aggregate that returns null when the correlation is undefined."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1 THEN corr({x}, {y}) END"


def histogram(relation: str, key: str, num_bins: int, count_alias: str) -> str:
    """Build a query for an equal-width histogram of column ``x`` per key."""
    return f"""
        WITH present AS (SELECT * FROM {relation} WHERE x IS NOT NULL),
        ranges AS (
            SELECT {key}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM present GROUP BY {key}),
        counts AS (
            SELECT {key}, least(floor({num_bins} * (x - lo) / (hi - lo) + 1e-9), {num_bins - 1}) AS bin, count(*) AS n
            FROM present JOIN ranges USING ({key}) GROUP BY ALL)
        SELECT {key}, every.bin::INT AS bin, round(lo + every.bin * (hi - lo) / {num_bins}, 9) AS lower_edge,
            round(lo + (every.bin + 1) * (hi - lo) / {num_bins}, 9) AS upper_edge, coalesce(n, 0) AS {count_alias}
        FROM (SELECT *, unnest(range({num_bins})) AS bin FROM ranges) every LEFT JOIN counts USING ({key}, bin)"""


PRODUCTION_MODEL = "(SELECT * FROM model_registry ORDER BY promoted_at DESC, model_version DESC LIMIT 1)"


def term_values(accounts: str, key: str, models: str = PRODUCTION_MODEL) -> str:
    """Build a subquery for the imputed and scaled ``value`` of each model term for every row."""
    return f"""(
        SELECT {key}, model_version, term_no, feature, weight,
            (coalesce(x, (inputs.category = terms.category)::DOUBLE, fill) - center) / scale AS value
        FROM ({unpivot_numeric_sql(with_derived_features(accounts), NUMERIC_FEATURES, key)}
              UNION ALL BY NAME {texts(accounts, CATEGORICAL_INPUTS, key)}) inputs
        JOIN model_terms terms USING (feature) SEMI JOIN {models} USING (model_version))"""


def linear_scores(accounts: str, key: str, models: str = PRODUCTION_MODEL) -> str:
    """Build a subquery for every row's unrounded probability ``p`` under each linear model in ``models``."""
    return f"""(
        SELECT {key}, model_version, 1 / (1 + exp(-(intercept + sum(weight * value ORDER BY term_no)))) AS p
        FROM {term_values(accounts, key, models)} JOIN model_registry USING (model_version)
        WHERE model_type = 'linear' GROUP BY {key}, model_version, intercept)"""


PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"

LATEST_PREDICTIONS = """(
    SELECT customer_id, batch_date, risk_probability FROM prediction_log
    WHERE customer_id IS NOT NULL AND risk_probability IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY scored_at DESC, prediction_id DESC) = 1)"""


def outcomes_as_of(as_of: str = "infinity") -> str:
    """Build a subquery for the latest outcome per account and week recorded before ``as_of``."""
    return f"""(
        SELECT customer_id, batch_date, risk_label FROM account_outcomes
        WHERE customer_id IS NOT NULL AND recorded_at < TIMESTAMP '{as_of}'
        QUALIFY row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY recorded_at DESC, outcome_id DESC) = 1
            AND risk_label IS NOT NULL)"""


def examples_as_of(as_of: str = "infinity") -> str:
    """Build a point-in-time join of the latest batch row per account and week to its outcome."""
    return f"""(
        SELECT * EXCLUDE (received_at) FROM (
            SELECT * FROM {clean_accounts("scoring_batches")} WHERE received_at < TIMESTAMP '{as_of}'
            QUALIFY row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY received_at DESC, row_id DESC) = 1)
        JOIN {outcomes_as_of(as_of)} USING (customer_id, batch_date))"""
