"""Reference DuckDB SQL for the exploration queries."""

from accountwatch.operators.profile import CHARTED_INPUTS
from accountwatch.plans.shared_sql import correlation, histogram, unpivot_numeric_sql
from accountwatch.schema import LABEL, NUMERIC_INPUTS

TARGET_DISTRIBUTION = """
    SELECT risk_label, if(risk_label = 1, 'High risk', 'Low risk') AS label_name, count(*) AS accounts,
        count(*) / sum(count(*)) OVER () AS share, sum(count(*)) OVER () / (2 * count(*)) AS class_weight
    FROM account_snapshots GROUP BY risk_label"""

RISK_RATE_BY_SEGMENT = """
    SELECT row_number() OVER (ORDER BY risk_rate DESC, customer_segment NULLS LAST)::INT AS rank_no, *
    FROM (SELECT customer_segment, count(*) AS accounts, sum(risk_label)::BIGINT AS high_risk,
              high_risk / accounts AS risk_rate
          FROM account_snapshots GROUP BY customer_segment)"""

CORRELATION_MATRIX = f"""
    WITH cells AS {unpivot_numeric_sql("account_snapshots", (*NUMERIC_INPUTS, LABEL), "customer_id")}
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pairs,
        {correlation("a.x", "b.x")} AS correlation
    FROM cells a JOIN cells b USING (customer_id) GROUP BY 1, 2"""

NUMERIC_HISTOGRAMS = histogram(
    unpivot_numeric_sql("account_snapshots", CHARTED_INPUTS), "feature", 30, "accounts"
)

RISK_INDICATORS = f"""
    SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INT AS rank_no,
        rank_no <= 10 AS charted
    FROM (SELECT feature, count(x) AS pairs, {correlation("x", "risk_label")} AS correlation
          FROM {unpivot_numeric_sql("account_snapshots", NUMERIC_INPUTS, "risk_label")} GROUP BY feature)"""
