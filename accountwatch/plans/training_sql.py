"""DuckDB reference SQL for the retraining set, the only training query expressible in SQL."""

from accountwatch.plans.shared_sql import examples_as_of
from accountwatch.schema import INPUTS

RETRAINING_SET = f"""
    SELECT customer_id, batch_date, row_id, {", ".join(INPUTS)}, risk_label FROM {examples_as_of("2025-04-14")}"""
