"""DuckDB SQL equivalents of the monitoring streams' final tables."""

from holdfast.plans.common_sql import (
    WEEKLY_FEED_CTE,
    LATEST_PREDICTIONS_CTE,
    CUSTOMERS_CTE,
    risk_segment_sql,
)
from holdfast.plans.monitoring_sql import WEEKLY_DRIFT_CTE

WEEKLY_DRIFT_REPORT = (
    f"WITH {CUSTOMERS_CTE}, {WEEKLY_FEED_CTE}, {WEEKLY_DRIFT_CTE} FROM distances"
)

CURRENT_RISK = f"""
WITH {LATEST_PREDICTIONS_CTE}
SELECT customer_id, score_id, make_timestamp(epoch_us(scored_at)) AS scored_at, model_version, prediction,
       {risk_segment_sql("prediction")} AS risk_segment
FROM latest
"""
