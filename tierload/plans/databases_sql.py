"""DuckDB SQL for the expected results of the plans in `databases`."""

from tierload.plans.shared_sql import (
    LOAD_TIMESTAMP_SQL,
    TIMESTAMPED_BATCH,
    period_load_sql,
)

DAILY_MERCHANT_STATS = f"""
SELECT CAST(paid_dttm AS DATE) AS paid_dt, merchant_id, count(*) AS n_rows,
       max(amount) AS max_amount, {LOAD_TIMESTAMP_SQL}
FROM ods_payments GROUP BY 1, 2
"""

RESTATED_PAYMENTS_WITHOUT_MONTH = f"""
SELECT * FROM {period_load_sql("ods_payments", TIMESTAMPED_BATCH)}
"""
