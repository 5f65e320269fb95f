"""DuckDB reference SQL for the prediction log reports."""

from accountwatch.plans.shared_sql import (
    ACTION_EXPR,
    PREDICTIONS,
    LATEST_PREDICTIONS,
    band,
    finite_or_null,
    histogram,
)

BANDED_PREDICTIONS = f"(SELECT *, {band('risk_probability')} AS risk_category, {ACTION_EXPR} AS recommended_action FROM {PREDICTIONS})"

RISK_BANDS = f"""
    SELECT prediction_id, batch_date, customer_id, risk_probability,
        {band("risk_probability", 0.30, 0.60)} AS risk_category, {ACTION_EXPR} AS recommended_action
    FROM {PREDICTIONS}"""

RISK_CATEGORY_COUNTS = f"""
    SELECT batch_date, name AS risk_category, count(*) FILTER (own = name) AS predictions,
        coalesce(predictions / nullif(count(own), 0), 0) AS share
    FROM (SELECT batch_date, risk_category AS own, unnest(['low', 'medium', 'high']) AS name FROM {BANDED_PREDICTIONS})
    GROUP BY batch_date, name"""

SCORING_KPIS = f"""
    SELECT batch_date, count(risk_probability) AS accounts_scored,
        count(*) FILTER (risk_probability >= 0.65) AS high_risk, avg(risk_probability) AS mean_probability
    FROM {PREDICTIONS} GROUP BY batch_date"""

ACTION_SUMMARY = f"""
    SELECT batch_date, risk_category, recommended_action, count(*) AS predictions,
        count(DISTINCT customer_id) AS accounts,
        row_number() OVER (PARTITION BY batch_date ORDER BY count(*) DESC, risk_category)::INT AS rank_no
    FROM {BANDED_PREDICTIONS} WHERE risk_probability IS NOT NULL GROUP BY 1, 2, 3"""

TOP_HIGH_RISK = f"""
    SELECT batch_date,
        row_number() OVER (PARTITION BY batch_date ORDER BY risk_probability DESC, prediction_id)::INT AS rank_no,
        prediction_id, customer_id, risk_probability, risk_category, recommended_action
    FROM {BANDED_PREDICTIONS} WHERE risk_probability IS NOT NULL QUALIFY rank_no <= 25"""

PREDICTION_HISTOGRAM = histogram(
    f"(SELECT batch_date, risk_probability AS x FROM {PREDICTIONS})",
    "batch_date",
    25,
    "predictions",
)

BAND_THRESHOLD_GRID = f"""
    WITH mediums AS (SELECT *, unnest(range(5, 95, 5))::INT AS medium_percent FROM {PREDICTIONS}),
    choices AS (SELECT *, unnest(range(medium_percent + 5, 100, 5))::INT AS high_percent FROM mediums)
    SELECT batch_date, medium_percent, high_percent,
        count(*) FILTER (risk_probability < medium_percent / 100) AS low_count,
        count(*) FILTER (risk_probability >= medium_percent / 100 AND risk_probability < high_percent / 100)
            AS medium_count,
        count(*) FILTER (risk_probability >= high_percent / 100) AS high_count
    FROM choices GROUP BY ALL"""

BAND_MIGRATION = f"""
    SELECT this.batch_date, coalesce({band("earlier.risk_probability")}, 'none') AS from_band,
        {band("this.risk_probability")} AS to_band, count(*) AS accounts
    FROM {LATEST_PREDICTIONS} this LEFT JOIN {LATEST_PREDICTIONS} earlier
        ON earlier.customer_id = this.customer_id AND earlier.batch_date = this.batch_date - 7
    GROUP BY ALL"""

REVIEW_CAPACITY_QUEUE = f"""
    SELECT batch_date, row_number() OVER (PARTITION BY batch_date ORDER BY risk_probability DESC, customer_id)
        AS queue_no, customer_id, risk_probability
    FROM {LATEST_PREDICTIONS} QUALIFY queue_no <= ceil(count(*) OVER (PARTITION BY batch_date) / 10)"""

SPEND_AT_RISK = f"""
    WITH matched AS (
        SELECT batch_date, risk_probability, coalesce(customer_segment, 'missing') AS customer_segment,
            coalesce({finite_or_null("monthly_spend")}, 0) AS spend
        FROM {LATEST_PREDICTIONS} standing ASOF LEFT JOIN account_contracts contracts
            ON standing.customer_id = contracts.customer_id AND standing.batch_date::TIMESTAMP > contracts.changed_at)
    SELECT batch_date, customer_segment, count(*) AS accounts, count(*) FILTER (risk_probability >= 0.65) AS high_risk,
        sum(spend) AS total_spend, sum(spend * risk_probability) AS expected_loss
    FROM matched GROUP BY ALL"""
