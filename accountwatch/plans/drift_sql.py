"""Reference DuckDB SQL for the drift queries."""

from accountwatch.functions.features import DERIVED_FEATURES
from accountwatch.plans.portfolio_sql import (
    BANDED_PREDICTIONS,
    RISK_CATEGORY_COUNTS,
    SCORING_KPIS,
)
from accountwatch.plans.shared_sql import (
    correlation,
    examples_as_of,
    with_derived_features,
    unpivot_numeric_sql,
    severity,
    texts,
)
from accountwatch.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS, REQUIRED_INPUTS


def _psi_term(expected: str, actual: str) -> str:
    expected = f"greatest({expected}, 1e-6)"
    actual = f"greatest({actual}, 1e-6)"
    return f"({actual} - {expected}) * ln({actual} / {expected})"


def _numeric_psi_query(baseline: str, current: str, final_select: str) -> str:
    """Build a numeric PSI query whose ``final_select`` reads from the ``details`` or ``indices`` CTE.

    Both inputs must have ``region``, ``feature`` and ``x`` columns; ``current`` also needs ``batch_date``.
    """
    in_bin = "x > coalesce(lower_edge, '-inf'::DOUBLE) AND x <= coalesce(upper_edge, 'inf'::DOUBLE)"
    return f"""(
        WITH old AS {baseline}, new AS {current},
        facts AS (
            SELECT region, feature, count(x) AS n, avg(x) AS reference_mean, min(x) AS lo, max(x) AS hi,
                least(10, count(DISTINCT x)) AS widths,
                list_sort(list_distinct(list_transform(
                    quantile_cont(x, {[decile / 10 for decile in range(11)]}), lambda q: round(q, 9)))) AS deciles
            FROM old GROUP BY region, feature),
        cuts AS (
            SELECT *, if(len(deciles) >= 3, deciles,
                         list_transform(range(widths + 1), lambda i: round(lo + i * (hi - lo) / widths, 9))) AS edges
            FROM facts WHERE widths >= 2),
        bins AS (
            SELECT region, feature, n, bin::INT AS bin, if(bin > 1, edges[bin], NULL) AS lower_edge,
                if(bin + 1 < len(edges), edges[bin + 1], NULL) AS upper_edge
            FROM (SELECT *, unnest(range(1, len(edges))) AS bin FROM cuts)),
        expected AS (
            SELECT bins.*, count(*) FILTER ({in_bin}) AS reference_rows
            FROM bins JOIN old USING (region, feature) GROUP BY ALL),
        details AS (
            SELECT batch_date, region, feature, bin, lower_edge, upper_edge, reference_rows,
                count(*) FILTER ({in_bin}) AS current_rows,
                {_psi_term("reference_rows / n", "current_rows / count(x)")} AS contribution
            FROM expected JOIN new USING (region, feature) WHERE x IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6, 7, n),
        indices AS (
            SELECT batch_date, region, feature, coalesce(n, 0) AS reference_rows, current_rows, reference_mean,
                current_mean, coalesce(psi, 0) AS psi_score, {severity("psi_score")} AS drift_severity
            FROM (SELECT batch_date, region, feature, count(x) AS current_rows, avg(x) AS current_mean
                  FROM new GROUP BY ALL)
            LEFT JOIN facts USING (region, feature)
            LEFT JOIN (SELECT batch_date, region, feature, sum(contribution) AS psi FROM details GROUP BY ALL)
                USING (batch_date, region, feature))
        SELECT {final_select})"""


def _category_shares_query(baseline: str, current: str) -> str:
    """Build a query for each category's baseline and current share, plus its feature's ``psi_score``.

    Both inputs must have ``feature`` and ``category`` columns; ``current`` also needs ``batch_date``.
    """
    return f"""(
        WITH old AS (
            SELECT feature, coalesce(category, 'missing') AS category,
                count(*) / sum(count(*)) OVER (PARTITION BY feature) AS r
            FROM {baseline} GROUP BY 1, 2),
        new AS (
            SELECT batch_date, feature, coalesce(category, 'missing') AS category,
                count(*) / sum(count(*)) OVER (PARTITION BY batch_date, feature) AS c
            FROM {current} GROUP BY 1, 2, 3),
        expected AS (SELECT * FROM old JOIN (SELECT DISTINCT batch_date, feature FROM new) USING (feature))
        SELECT batch_date, feature, category, coalesce(r, 0) AS reference_value, coalesce(c, 0) AS current_value,
            sum({_psi_term("reference_value", "current_value")}) OVER (PARTITION BY batch_date, feature) AS psi_score
        FROM expected FULL JOIN new USING (batch_date, feature, category))"""


_OLD = "'' AS region"
_NEW = "batch_date, '' AS region"
_UNPIVOTED_NUMERIC_INPUTS = unpivot_numeric_sql(
    "account_snapshots", NUMERIC_INPUTS, _OLD
), unpivot_numeric_sql("scoring_batches", NUMERIC_INPUTS, _NEW)
_CATEGORY_SHARES = _category_shares_query(
    texts("account_snapshots", CATEGORICAL_INPUTS),
    texts("scoring_batches", CATEGORICAL_INPUTS, "batch_date"),
)

NUMERIC_PSI = _numeric_psi_query(
    *_UNPIVOTED_NUMERIC_INPUTS,
    "batch_date, feature, psi_score, drift_severity FROM indices",
)

NUMERIC_PSI_BINS = _numeric_psi_query(
    *_UNPIVOTED_NUMERIC_INPUTS, "* EXCLUDE (region) FROM details"
)

CATEGORICAL_PSI = f"""
    SELECT batch_date, feature, count(*) AS categories, count(*) FILTER (reference_value = 0) AS new_categories,
        psi_score, {severity("psi_score")} AS drift_severity
    FROM {_CATEGORY_SHARES} GROUP BY batch_date, feature, psi_score"""

REGIONAL_DRIFT = _numeric_psi_query(
    unpivot_numeric_sql(
        "account_snapshots", NUMERIC_INPUTS, "coalesce(region, 'missing') AS region"
    ),
    unpivot_numeric_sql(
        "scoring_batches",
        NUMERIC_INPUTS,
        "batch_date, coalesce(region, 'missing') AS region",
    ),
    "* EXCLUDE (reference_mean, current_mean) FROM indices",
)

ENGINEERED_FEATURE_DRIFT = _numeric_psi_query(
    f"(SELECT * REPLACE (round(x, 9) AS x) FROM {unpivot_numeric_sql(with_derived_features('account_snapshots'), DERIVED_FEATURES, _OLD)})",
    f"(SELECT * REPLACE (round(x, 9) AS x) FROM {unpivot_numeric_sql(with_derived_features('scoring_batches'), DERIVED_FEATURES, _NEW)})",
    "batch_date, feature, reference_mean, current_mean, psi_score, drift_severity FROM indices",
)

FEATURE_REPORT = f"""(
    WITH shares AS {_CATEGORY_SHARES}
    SELECT batch_date, 'numeric_mean_and_psi' AS metric_type, feature, '' AS category,
        reference_mean AS reference_value, current_mean AS current_value,
        current_mean - reference_mean AS absolute_change,
        absolute_change / nullif(reference_mean, 0) AS percent_change, psi_score
    FROM {_numeric_psi_query(*_UNPIVOTED_NUMERIC_INPUTS, "* FROM indices")}
    UNION ALL BY NAME
    SELECT DISTINCT batch_date, 'categorical_psi' AS metric_type, feature, '' AS category, psi_score FROM shares
    UNION ALL BY NAME
    SELECT *, 'category_distribution_change' AS metric_type, current_value - reference_value AS absolute_change
    FROM shares)"""

DRIFT_REPORT = f"""
    WITH weeks AS (SELECT DISTINCT batch_date FROM scoring_batches)
    SELECT *, {severity("psi_score")} AS drift_severity FROM (
        SELECT * FROM {FEATURE_REPORT}
        UNION ALL BY NAME
        SELECT batch_date, 'prediction_distribution_shift' AS metric_type, 'risk_probability' AS feature,
            'mean' AS category, mean_probability AS current_value
        FROM weeks LEFT JOIN ({SCORING_KPIS}) USING (batch_date)
        UNION ALL BY NAME
        SELECT batch_date, 'prediction_category_share' AS metric_type, 'risk_category' AS feature,
            risk_category AS category, coalesce(share, 0) AS current_value
        FROM (SELECT *, unnest(['low', 'medium', 'high']) AS risk_category FROM weeks)
        LEFT JOIN ({RISK_CATEGORY_COUNTS}) USING (batch_date, risk_category))"""

_FEATURE_LIST_AGG = f"string_agg(feature, ', ' ORDER BY list_position({list(REQUIRED_INPUTS)}, feature))"

DRIFT_SUMMARY = f"""
    SELECT batch_date, (SELECT count(*) FROM account_snapshots) AS reference_rows, current_rows,
        max(psi_score) AS max_psi, {severity("max_psi")} AS drift_status,
        coalesce({_FEATURE_LIST_AGG} FILTER (psi_score >= 0.25), 'none') AS high_features,
        coalesce({_FEATURE_LIST_AGG} FILTER (psi_score >= 0.10 AND psi_score < 0.25), 'none') AS moderate_features
    FROM {FEATURE_REPORT}
    JOIN (SELECT batch_date, count(*) AS current_rows FROM scoring_batches GROUP BY ALL) USING (batch_date)
    WHERE metric_type <> 'category_distribution_change' GROUP BY batch_date, current_rows"""

TOP_DRIFT = f"""
    SELECT batch_date, row_number() OVER (
            PARTITION BY batch_date ORDER BY round(psi_score, 9) DESC, feature, metric_type, category)::INT AS rank_no,
        metric_type, feature, category, psi_score, {severity("psi_score")} AS drift_severity
    FROM {FEATURE_REPORT} QUALIFY rank_no <= 10"""


def _first_week_drift_ctes(numeric_col: str, categorical_col: str) -> str:
    """Build the ``by_number`` and ``by_category`` PSI CTEs, using the first week as the baseline.

    The enclosing query must define a ``logged`` CTE with a ``batch_date`` column.
    """
    baseline = (
        "(SELECT * FROM logged WHERE batch_date = (SELECT min(batch_date) FROM logged))"
    )
    return f"""
        by_number AS {_numeric_psi_query(unpivot_numeric_sql(baseline, [numeric_col], _OLD), unpivot_numeric_sql("logged", [numeric_col], _NEW), "* FROM indices")},
        by_category AS (
            SELECT DISTINCT batch_date, feature, psi_score
            FROM {_category_shares_query(texts(baseline, [categorical_col]), texts("logged", [categorical_col], "batch_date"))})"""


PREDICTION_DRIFT = f"""
    WITH logged AS (SELECT * FROM {BANDED_PREDICTIONS} WHERE risk_probability IS NOT NULL),
    {_first_week_drift_ctes("risk_probability", "risk_category")}
    SELECT batch_date, current_rows AS predictions, current_mean AS mean_probability, by_number.psi_score,
        by_category.psi_score AS band_psi, drift_severity
    FROM by_number JOIN by_category USING (batch_date)"""

EVENT_WEEKLY_DRIFT = f"""
    WITH logged AS (SELECT *, date_trunc('week', ts)::DATE AS batch_date FROM events WHERE ts IS NOT NULL),
    {_first_week_drift_ctes("value", "event_type")}
    SELECT batch_date AS week_start, feature, row_count, psi_score, {severity("psi_score")} AS drift_severity
    FROM (SELECT batch_date, feature, psi_score FROM by_number UNION ALL SELECT * FROM by_category)
    JOIN (SELECT batch_date, count(*) AS row_count FROM logged GROUP BY ALL) USING (batch_date)"""

CONCEPT_DRIFT = f"""
    SELECT * FROM (
        SELECT batch_date, feature, count(x) AS pairs, round({correlation("x", "risk_label")}, 9) AS current_correlation
        FROM {unpivot_numeric_sql(examples_as_of(), NUMERIC_INPUTS, "batch_date, risk_label")} GROUP BY batch_date, feature)
    JOIN (
        SELECT feature, round({correlation("x", "risk_label")}, 9) AS reference_correlation
        FROM {unpivot_numeric_sql("account_snapshots", NUMERIC_INPUTS, "risk_label")} GROUP BY feature) USING (feature)"""
