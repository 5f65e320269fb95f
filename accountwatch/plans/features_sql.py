"""Reference DuckDB SQL for the feature and preprocessing queries."""

from accountwatch.functions.features import DERIVED_FEATURES, NUMERIC_FEATURES
from accountwatch.plans.shared_sql import (
    clean_accounts,
    with_derived_features,
    unpivot_numeric_sql,
    term_values,
    texts,
)
from accountwatch.schema import CATEGORICAL_INPUTS

CUSTOMER_FEATURES = f"SELECT row_id, {', '.join(DERIVED_FEATURES)} FROM {with_derived_features('scoring_batches')}"

RULE_RISK_SCORE = f"""
    WITH filled AS (
        SELECT *, coalesce(support_ticket_count, 0)::DOUBLE AS tickets, coalesce(product_usage_score, 60) AS usage,
            coalesce(satisfaction_score, 3.5) AS satisfaction, coalesce(failed_interactions, 0)::DOUBLE AS failed,
            coalesce(previous_escalations, 0)::DOUBLE AS escalations, coalesce(severity_high_count, 0)::DOUBLE AS high,
            coalesce(severity_critical_count, 0)::DOUBLE AS critical
        FROM {clean_accounts("scoring_batches")})
    SELECT row_id, round(
        0.115 * tickets + 0.03 * coalesce(avg_response_time_hours, 8) + 0.007 * coalesce(avg_resolution_time_hours, 34)
        - 0.03 * usage - 0.78 * satisfaction + 0.46 * failed + 0.78 * escalations + 0.31 * high + 0.72 * critical
        + CASE contract_type WHEN 'monthly' THEN 0.8 WHEN 'multi_year' THEN -0.45 ELSE 0 END
        + CASE customer_segment WHEN 'SMB' THEN 0.28 WHEN 'Strategic' THEN -0.18 ELSE 0 END
        + CASE WHEN renewal_due_days < 0 THEN 1.28 WHEN renewal_due_days <= 45 THEN 0.82 ELSE 0 END
        + if(account_age_months < 6, 0.62, 0)
        + if(usage < 45 AND monthly_spend > (SELECT round(quantile_cont(monthly_spend, 0.85), 9) FROM filled), 0.9, 0)
        + if(tickets >= 9 AND satisfaction <= 3.6, 0.95, 0) + if(failed >= 4 AND escalations >= 1, 0.85, 0)
        + if(critical >= 2 OR high >= 5, 0.88, 0), 6) AS rule_score
    FROM filled"""

RULE_RISK_LABEL = f"""
    SELECT *, (rule_score >= cutoff)::INT AS rule_label, 1 / (1 + exp(cutoff - rule_score)) AS rule_probability
    FROM (SELECT *, round(quantile_cont(rule_score, 0.8) OVER (), 9) AS cutoff FROM ({RULE_RISK_SCORE}))"""

STABLE_HASH_SPLIT = """
    SELECT customer_id, (('0x' || md5('42:' || customer_id)[:8])::BIGINT % 100)::INT AS bucket,
        CASE WHEN bucket < 60 THEN 'train' WHEN bucket < 80 THEN 'validation' ELSE 'test' END AS split
    FROM account_snapshots"""

NUMERIC_FIT_STATISTICS = f"""
    WITH imputed AS (
        SELECT *, median(x) OVER (PARTITION BY feature) AS middle, coalesce(x, middle) AS filled
        FROM {unpivot_numeric_sql(with_derived_features("account_snapshots"), NUMERIC_FEATURES)})
    SELECT feature, count(x) AS observed, middle AS median, avg(filled) AS mean,
        if(min(x) = max(x), 0, stddev_pop(filled)) AS std, if(min(x) = max(x), 1, stddev_pop(filled)) AS scale
    FROM imputed GROUP BY feature, middle"""

CATEGORY_VOCABULARY = f"""
    WITH seen AS {texts("account_snapshots", CATEGORICAL_INPUTS)},
    fills AS (
        SELECT feature, category AS fill FROM seen WHERE category IS NOT NULL GROUP BY feature, category
        QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1),
    imputed AS (SELECT feature, coalesce(category, fill) AS category, fill FROM seen JOIN fills USING (feature))
    SELECT feature, category,
        (row_number() OVER (ORDER BY list_position({list(CATEGORICAL_INPUTS)}, feature), category) - 1)::INT AS slot,
        count(*) AS accounts, category = fill AS is_fill
    FROM imputed GROUP BY feature, category, fill"""

SCALED_FEATURES = f"""
    WITH scaled AS (
        SELECT row_id, feature, coalesce((coalesce(x, median) - mean) / scale, 0) AS z
        FROM {unpivot_numeric_sql(with_derived_features("scoring_batches"), NUMERIC_FEATURES, "row_id")}
        JOIN ({NUMERIC_FIT_STATISTICS}) USING (feature))
    SELECT row_id, {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in NUMERIC_FEATURES)}
    FROM scaled GROUP BY row_id"""

ONEHOT_FEATURES = f"""
    WITH hits AS (
        SELECT row_id, slot, coalesce(inputs.category = known.category, is_fill)::INT AS hit
        FROM {texts("scoring_batches", CATEGORICAL_INPUTS, "row_id")} inputs
        JOIN ({CATEGORY_VOCABULARY}) known USING (feature))
    SELECT row_id, list(hit ORDER BY slot) AS indicators, (4 - sum(hit))::INT AS unseen FROM hits GROUP BY row_id"""

MODEL_INPUT_VECTORS = f"""
    SELECT row_id, model_version, list(value ORDER BY term_no) AS features
    FROM {term_values("scoring_batches", "row_id")} GROUP BY row_id, model_version"""
