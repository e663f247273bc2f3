"""DuckDB queries for the expected results of the `table_loads` plans."""

from tierload.plans.shared_sql import (
    PAYMENT_COLUMNS_SQL,
    LOAD_TIMESTAMP_SQL,
    TIMESTAMPED_BATCH,
    TOTAL_AMOUNT_SQL,
    latest,
    month,
    with_partition_month_sql,
)

_OTHER_COLUMNS = (
    "merchant_id account_id paid_dttm amount currency status channel note".split()
)

ENSURED_TABLE_SIZES = f"""
SELECT 'raw_payments' AS table_name, CAST(NULL AS DATE) AS partition_month, count(*) AS n_rows,
       11 AS n_columns
FROM payment_batch HAVING count(*) > 0
UNION ALL
SELECT 'ods_payments', {month("paid_dttm")}, count(*), 12 FROM payment_batch GROUP BY 2
"""

REFRESHED_PAYMENTS = with_partition_month_sql(TIMESTAMPED_BATCH)

REFRESHED_CHARGES = with_partition_month_sql(
    f"(SELECT *, {LOAD_TIMESTAMP_SQL} FROM legacy_charges WHERE utc_created_dttm >= TIMESTAMP '2023-07-01')",
    "charged_dttm",
)

_LATEST_STORED = latest(
    "ods_payments", "payment_id", "utc_created_dttm", "utc_upload_dttm", *_OTHER_COLUMNS
)

LATEST_PAYMENT_VERSIONS = with_partition_month_sql(
    f"(SELECT {PAYMENT_COLUMNS_SQL}, {LOAD_TIMESTAMP_SQL} FROM {_LATEST_STORED})"
)

PAYMENTS_AFTER_PARTITION_LOAD = f"""
WITH stored AS (
    SELECT * REPLACE (nullif(channel, '') AS channel) FROM ({with_partition_month_sql("ods_payments")})
),
batch AS (SELECT * REPLACE (nullif(channel, '') AS channel) FROM ({with_partition_month_sql(TIMESTAMPED_BATCH)}))
SELECT * FROM stored s
WHERE NOT EXISTS (
    SELECT 1 FROM batch b
    WHERE b.partition_month IS NOT DISTINCT FROM s.partition_month
      AND b.channel IS NOT DISTINCT FROM s.channel
)
UNION ALL SELECT * FROM batch
"""

PAYMENTS_AFTER_UPSERT = with_partition_month_sql(f"""(
    SELECT * FROM ods_payments WHERE payment_id NOT IN (SELECT payment_id FROM payment_batch)
    UNION ALL
    SELECT * FROM {latest(TIMESTAMPED_BATCH, "payment_id", "utc_created_dttm", *_OTHER_COLUMNS)}
)""")

PAYMENTS_OF_UNMERGED_ACCOUNTS = f"""
{with_partition_month_sql("ods_payments p")}
WHERE NOT EXISTS (
    SELECT 1 FROM account_changes c WHERE c.account_id = p.account_id AND merged_into_id IS NOT NULL
)
"""

MONTHS_BY_LOCATION = f"""
SELECT CASE WHEN paid_dttm < TIMESTAMP '2023-07-01' THEN 'archive' ELSE 'table' END AS place,
       {month("paid_dttm")} AS partition_month, count(*) AS n_rows, {TOTAL_AMOUNT_SQL}
FROM ods_payments GROUP BY 1, 2
"""


def _period_load_outcome_sql(table_name: str, source: str, column: str) -> str:
    return f"""
    SELECT '{table_name}', 'loaded', count(*), count(*) - count({column}),
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {source} WHERE {column} IS NOT NULL)),
           count(DISTINCT {month(column)})
    FROM {source}"""


LOAD_OUTCOMES = f"""
SELECT 'mart_nation' AS table_name, 'failed' AS outcome, count(*) AS n_read,
       CAST(NULL AS BIGINT) AS n_rejected, CAST(NULL AS BIGINT) AS n_stored,
       CAST(NULL AS BIGINT) AS n_partitions
FROM nation
UNION ALL {_period_load_outcome_sql("ods_orders", "orders", "o_orderdate")}
UNION ALL {_period_load_outcome_sql("raw_lineitem", "lineitem", "l_shipdate")}
UNION ALL {_period_load_outcome_sql("raw_events", "events", "ts")}
UNION ALL SELECT 'ods_customer', 'loaded', count(*), 0, count(*), 0 FROM customer
"""
