"""DuckDB SQL for the expected results of the plans in `building_blocks`."""

from tierload.plans.shared_sql import PAYMENT_COLUMNS_SQL, TOTAL_AMOUNT_SQL, month

_WINDOWS = {
    "none": "true",
    "from": "utc_created_dttm >= TIMESTAMP '2024-01-10'",
    "until": "utc_created_dttm <= TIMESTAMP '2024-01-20'",
    "both": "utc_created_dttm BETWEEN TIMESTAMP '2024-01-10' AND TIMESTAMP '2024-01-20'",
    "reversed": "utc_created_dttm BETWEEN TIMESTAMP '2024-01-20' AND TIMESTAMP '2024-01-10'",
    "whole_days": "CAST(utc_created_dttm AS DATE) BETWEEN DATE '2024-01-10' AND DATE '2024-01-20'",
}

WINDOW_SUMMARY_STATS = " UNION ALL ".join(f"""
    SELECT '{name}' AS window_name, count(*) AS n_rows, min(utc_created_dttm) AS first_dttm,
           max(utc_created_dttm) AS last_dttm, {TOTAL_AMOUNT_SQL}
    FROM ods_payments WHERE {condition}""" for name, condition in _WINDOWS.items())

PAYMENTS_OUTSIDE_PERIOD = f"""
SELECT o.*, CASE WHEN paid_dttm < lo THEN 'before' ELSE 'after' END AS side
FROM ods_payments o, (SELECT min(paid_dttm) AS lo, max(paid_dttm) AS hi FROM payment_batch)
WHERE ({month("paid_dttm")} = {month("lo")} AND paid_dttm < lo)
   OR ({month("paid_dttm")} = {month("hi")} AND paid_dttm > hi)
"""

DELIVERY_BOUNDS = f"""
SELECT delivered_dt, count(*) AS n_rows, count(*) - count(paid_dttm) AS n_undated,
       min(paid_dttm) AS lo_dttm, max(paid_dttm) AS hi_dttm, {month("lo_dttm")} AS first_day,
       last_day(hi_dttm) AS last_day, CAST(count(DISTINCT {month("paid_dttm")}) AS INT) AS n_months,
       CAST(coalesce(date_diff('month', lo_dttm, hi_dttm) + 1 - n_months, 0) AS INT) AS n_gap_months
FROM payment_deliveries GROUP BY 1
"""

PAYMENT_DUPLICATE_COUNTS = (
    "SELECT *, count(*) AS n_copies FROM ods_payments GROUP BY ALL"
)

UNION_BY_POSITION = f"""
SELECT * FROM payment_batch
UNION ALL SELECT * FROM legacy_charges
UNION ALL SELECT {PAYMENT_COLUMNS_SQL} FROM payment_deliveries
"""

UNION_BY_NAME = """
SELECT 'ods_payments' AS source_table, * FROM ods_payments
UNION ALL BY NAME SELECT 'payment_batch' AS source_table, * FROM payment_batch
UNION ALL BY NAME SELECT 'payment_deliveries' AS source_table, * FROM payment_deliveries
"""

STORED_OR_RESTATED_PAYMENTS = f"""
SELECT {PAYMENT_COLUMNS_SQL} FROM ods_payments UNION SELECT * FROM payment_batch
"""

PAYMENT_CALENDAR = f"""
SELECT payment_id, paid_dttm, {month("paid_dttm")} AS month_start, last_day(paid_dttm) AS month_end,
       CAST(paid_dttm AS DATE) - 1 AS previous_day
FROM ods_payments
"""
