"""DuckDB reference SQL for the scoring queries."""

from accountwatch.functions.csv import NULL_TOKENS
from accountwatch.plans.drift_sql import FEATURE_REPORT
from accountwatch.plans.intake_sql import PARSED_UPLOADS
from accountwatch.plans.shared_sql import (
    ACTION_EXPR,
    PRODUCTION_MODEL,
    band,
    clean_accounts,
    linear_scores,
    term_values,
)
from accountwatch.schema import ID, INPUTS, LABEL, METRICS

_PREDICTION_OUTPUT_COLUMNS = f"""
    round(p, 6) AS risk_probability, {band("risk_probability")} AS risk_category, {ACTION_EXPR} AS recommended_action"""

WEEKLY_PREDICTIONS = f"""
    SELECT customer_id, {_PREDICTION_OUTPUT_COLUMNS}, row_id, batch_date, {", ".join(INPUTS)}
    FROM {clean_accounts("scoring_batches")} JOIN {linear_scores("scoring_batches", "row_id")} USING (row_id)"""

UPLOAD_PREDICTIONS = f"""
    WITH {PARSED_UPLOADS},
    good AS (
        SELECT *, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS place FROM parsed
        QUALIFY status = 'ok' AND len(absent) = 0)
    SELECT upload_id, line_no,
        if(list_contains(header, 'customer_id'), customer_id, printf('UPLOAD-%06d', place)) AS customer_id, {_PREDICTION_OUTPUT_COLUMNS}
    FROM good JOIN {linear_scores("good", "upload_id, line_no")} USING (upload_id, line_no)"""

UPLOAD_REVIEW = f"""
    WITH {PARSED_UPLOADS}
    SELECT scored.*, {", ".join(INPUTS)},
        list_filter(header, lambda name, place: list_position(header, name) = place
            AND NOT list_contains({[ID, *INPUTS, LABEL]}, name)) AS extra_names,
        [if(list_contains({list(NULL_TOKENS)}, field), NULL, field)
            FOR field IN [fields[list_position(header, name)] FOR name IN extra_names]] AS extra_values,
        row_number() OVER (PARTITION BY upload_id ORDER BY risk_probability DESC, line_no)::INT AS rank_no,
        count(*) OVER upload AS accounts_scored, count(*) FILTER (risk_category = 'high') OVER upload AS high_risk,
        avg(risk_probability) OVER upload AS mean_probability
    FROM ({UPLOAD_PREDICTIONS}) scored JOIN parsed USING (upload_id, line_no)
    WINDOW upload AS (PARTITION BY upload_id) QUALIFY rank_no <= 25"""

_PRODUCTION_METRIC_COLUMNS = ", ".join(
    f"(SELECT coalesce(test_metrics.{name}, 0) FROM {PRODUCTION_MODEL}) AS {name}"
    for name in METRICS
)

DASHBOARD_OVERVIEW = f"""
    SELECT *, (SELECT coalesce(model_name, 'unknown') FROM {PRODUCTION_MODEL}) AS best_model, {_PRODUCTION_METRIC_COLUMNS}
    FROM (SELECT batch_date, count(*) AS accounts_scored, count(*) FILTER (risk_probability >= 0.65) AS high_risk,
              avg(risk_probability) AS mean_probability
          FROM ({WEEKLY_PREDICTIONS}) GROUP BY batch_date)
    JOIN (SELECT batch_date, max(psi_score) AS max_psi, count(*) FILTER (psi_score >= 0.25) AS high_drift_flags
          FROM {FEATURE_REPORT} GROUP BY batch_date) USING (batch_date)"""

TREE_MODEL_SCORING = f"""
    WITH RECURSIVE inputs AS MATERIALIZED
        {term_values("scoring_batches", "row_id", "(SELECT * FROM model_registry WHERE model_type <> 'linear')")},
    visited AS (
        SELECT row_id, model_version, tree_no, node_no
        FROM (SELECT DISTINCT row_id, model_version FROM inputs) JOIN model_trees USING (model_version)
        WHERE node_no = 0
        UNION ALL
        SELECT row_id, model_version, tree_no, if(value <= cut, left_node, right_node)
        FROM visited JOIN model_trees USING (model_version, tree_no, node_no)
        JOIN inputs USING (row_id, model_version, term_no))
    SELECT row_id, model_version,
        if(model_type = 'forest', sum(leaf_value ORDER BY tree_no) / count(*),
           1 / (1 + exp(-(intercept + sum(leaf_value ORDER BY tree_no))))) AS risk_probability
    FROM visited JOIN model_trees USING (model_version, tree_no, node_no) JOIN model_registry USING (model_version)
    WHERE term_no = -1 GROUP BY row_id, model_version, model_type, intercept"""

CHAMPION_CHALLENGER = f"""
    WITH scores AS MATERIALIZED (
        SELECT row_id, model_version, round(p, 6) AS p
        FROM (SELECT * FROM {linear_scores("scoring_batches", "row_id", "model_registry")}
              UNION ALL SELECT * FROM ({TREE_MODEL_SCORING})))
    SELECT theirs.model_version AS challenger_version, {band("ours.p")} AS production_band,
        {band("theirs.p")} AS challenger_band, count(*) AS row_count,
        avg(ours.p) AS production_mean, avg(theirs.p) AS challenger_mean
    FROM scores ours JOIN scores theirs USING (row_id)
    WHERE ours.model_version = (SELECT model_version FROM {PRODUCTION_MODEL}) AND theirs.model_version <> ours.model_version
    GROUP BY ALL"""

ROLLED_BACK_PREDICTIONS = f"""
    WITH earlier AS (
        FROM (SELECT * FROM {linear_scores("scoring_batches", "row_id", "model_registry")}
              UNION ALL SELECT * FROM ({TREE_MODEL_SCORING}))
        WHERE model_version = (
            SELECT model_version FROM model_registry ORDER BY promoted_at DESC, model_version DESC LIMIT 1 OFFSET 1)),
    chosen AS (
        SELECT row_id, batch_date, customer_id, batch_date >= DATE '2025-02-17' AS rescored,
            if(rescored, model_version, (SELECT model_version FROM {PRODUCTION_MODEL})) AS version,
            if(rescored, earlier.p, risk_probability) AS p, if(rescored, risk_category, NULL) AS previous_category
        FROM ({WEEKLY_PREDICTIONS}) JOIN earlier USING (row_id))
    SELECT row_id, batch_date, customer_id, version AS model_version, {_PREDICTION_OUTPUT_COLUMNS}, previous_category FROM chosen"""

_STRESSED_BATCHES = f"""(
    SELECT * REPLACE (
        coalesce(support_ticket_count, 0) + 4 AS support_ticket_count,
        coalesce(failed_interactions, 0) + 2 AS failed_interactions,
        round(least(greatest(coalesce(satisfaction_score, 3.5) - 0.8, 1), 5), 9) AS satisfaction_score,
        round(least(greatest(coalesce(product_usage_score, 60) - 12, 1), 100), 9) AS product_usage_score)
    FROM {clean_accounts("scoring_batches")})"""

WHATIF_BAND_IMPACT = f"""
    WITH outcomes AS (
        SELECT batch_date, round(plain.p, 6) AS p_before, round(stressed.p, 6) AS p_after
        FROM scoring_batches JOIN {linear_scores("scoring_batches", "row_id")} plain USING (row_id)
        JOIN {linear_scores(_STRESSED_BATCHES, "row_id")} stressed USING (row_id))
    SELECT batch_date, {band("p_before")} AS band_before, {band("p_after")} AS band_after, count(*) AS row_count,
        avg(p_before) AS mean_before, avg(p_after) AS mean_after
    FROM outcomes GROUP BY ALL"""


def _contributions(accounts: str, key: str) -> str:
    return f"""(
        SELECT {key}, feature, sum(weight * value ORDER BY term_no) AS contribution
        FROM {term_values(accounts, key)} GROUP BY ALL)"""


RISK_REASONS = f"""
    SELECT row_id, batch_date, customer_id, risk_probability, feature, contribution,
        row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, feature)::INT AS rank_no
    FROM ({WEEKLY_PREDICTIONS}) JOIN {_contributions("scoring_batches", "row_id")} USING (row_id)
    WHERE risk_category = 'high' AND contribution > 0 QUALIFY rank_no <= 3"""

DRIFT_IMPACT = f"""
    SELECT batch_date, feature, reference_mean, current_mean, current_mean - reference_mean AS log_odds_shift
    FROM (SELECT batch_date, feature, avg(contribution) AS current_mean
          FROM {_contributions("scoring_batches", "row_id, batch_date")} GROUP BY ALL)
    JOIN (SELECT feature, avg(contribution) AS reference_mean
          FROM {_contributions("account_snapshots", "customer_id")} GROUP BY ALL) USING (feature)"""
