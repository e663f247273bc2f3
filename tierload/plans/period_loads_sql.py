"""DuckDB reference queries that define the expected results of the `period_loads` plans."""

from tierload.plans.shared_sql import (
    PAYMENT_COLUMNS_SQL,
    LOAD_TIMESTAMP_SQL,
    TIMESTAMPED_BATCH,
    TIMESTAMPED_DELIVERIES,
    TOTAL_AMOUNT_SQL,
    LANDED_CTE,
    period_load_sql,
    month,
    retained_rows_sql,
    with_partition_month_sql,
)

RESTATED_PAYMENTS = with_partition_month_sql(
    period_load_sql("ods_payments", TIMESTAMPED_BATCH)
)

PAYMENTS_RESTATED_TWICE = with_partition_month_sql(
    period_load_sql(
        "ods_payments",
        "(SELECT *, TIMESTAMP '2024-07-02 03:00:00' AS utc_upload_dttm FROM payment_batch)",
    )
)

RESTATED_PAYMENTS_GAPS_CLEARED = f"""
WITH span AS (SELECT min(paid_dttm) AS lo, max(paid_dttm) AS hi FROM payment_batch),
stored AS (
    SELECT o.*,
           coalesce({month("paid_dttm")} BETWEEN {month("lo")} AND {month("hi")}, false) AS touched,
           paid_dttm BETWEEN lo AND hi AS removed
    FROM ods_payments o, span
),
final AS (
    SELECT {PAYMENT_COLUMNS_SQL}, utc_upload_dttm FROM stored WHERE NOT touched
    UNION ALL (
        SELECT {PAYMENT_COLUMNS_SQL}, utc_upload_dttm FROM stored WHERE touched AND NOT removed
        UNION
        SELECT * FROM {TIMESTAMPED_BATCH} WHERE paid_dttm IS NOT NULL
    )
)
{with_partition_month_sql("final")}
"""

CONSOLIDATED_MONTHS = f"""
SELECT {month("paid_dttm")} AS partition_month, count(*) AS n_rows,
       count(DISTINCT payment_id) AS n_payments, {TOTAL_AMOUNT_SQL}
FROM (
    SELECT {PAYMENT_COLUMNS_SQL} FROM ods_payments
    UNION SELECT * FROM legacy_charges
    UNION SELECT * FROM payment_batch
)
WHERE utc_created_dttm <= TIMESTAMP '2024-05-20' AND paid_dttm IS NOT NULL
GROUP BY 1
"""

BACKFILLED_PAYMENTS = f"""
WITH accepted AS (
    SELECT * FROM {TIMESTAMPED_DELIVERIES}
    WHERE delivered_dt NOT IN (SELECT delivered_dt FROM payment_deliveries WHERE paid_dttm IS NULL)
),
stored AS (
    SELECT *, coalesce({month("paid_dttm")} IN (SELECT {month("paid_dttm")} FROM accepted), false)
              AS rewritten
    FROM ods_payments
),
final AS (
    SELECT {PAYMENT_COLUMNS_SQL}, utc_upload_dttm FROM stored WHERE NOT rewritten
    UNION ALL (
        SELECT {PAYMENT_COLUMNS_SQL}, utc_upload_dttm FROM {retained_rows_sql("stored", "accepted", "true")}
        WHERE rewritten
        UNION
        SELECT {PAYMENT_COLUMNS_SQL}, utc_upload_dttm
        FROM {retained_rows_sql("accepted", "accepted", "b.delivered_dt > r.delivered_dt")}
    )
)
{with_partition_month_sql("final")}
"""

# Each recursive step carries the table state as counts of identical rows. A null sentinel row
# with a count of zero keeps the recursion going if the table is empty.
DELIVERY_VALIDATION_RESULTS = f"""
WITH RECURSIVE offered AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY delivered_dt) AS step, delivered_dt, paid_dttm
    FROM (SELECT DISTINCT * FROM payment_deliveries)
),
batches AS MATERIALIZED (
    SELECT step, delivered_dt, count(paid_dttm) AS n_batch, count(paid_dttm) < count(*) AS undated,
           min(paid_dttm) AS lo, max(paid_dttm) AS hi, list(DISTINCT {month("paid_dttm")}) AS months
    FROM offered GROUP BY 1, 2
),
states(step, paid_dttm, copies, n_replaced, verdict) AS (
    SELECT CAST(0 AS BIGINT), paid_dttm, copies, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
    FROM (
        SELECT paid_dttm, count(*) AS copies FROM ods_payments GROUP BY {PAYMENT_COLUMNS_SQL}, utc_upload_dttm
        UNION ALL SELECT NULL, 0
    )
    UNION ALL (
        WITH marked AS (
            SELECT b.step, s.paid_dttm, s.copies, b.n_batch, b.undated,
                   coalesce(list_contains(b.months, {month("s.paid_dttm")}), false) AS rewritten,
                   rewritten AND s.paid_dttm BETWEEN b.lo AND b.hi AS replaced
            FROM states s JOIN batches b ON b.step = s.step + 1
        ),
        judged AS (
            SELECT step,
                   CAST(sum(CASE WHEN replaced THEN copies ELSE 0 END) AS BIGINT) AS n_replaced,
                   CASE WHEN undated THEN 'undated'
                        WHEN n_batch * 5 < n_replaced * 4 THEN 'too_small'
                        ELSE 'loaded' END AS verdict
            FROM marked GROUP BY step, n_batch, undated
        )
        SELECT step, paid_dttm, CASE WHEN verdict = 'loaded' AND rewritten THEN 1 ELSE copies END,
               n_replaced, verdict
        FROM marked JOIN judged USING (step) WHERE NOT (verdict = 'loaded' AND replaced)
        UNION ALL
        SELECT step, paid_dttm, 1, n_replaced, verdict
        FROM offered JOIN judged USING (step) WHERE verdict = 'loaded'
    )
)
SELECT delivered_dt, verdict, n_batch, n_replaced, CAST(sum(copies) AS BIGINT) AS n_table
FROM states JOIN batches USING (step) GROUP BY 1, 2, 3, 4
"""

MONTHS_AFTER_LATE_ROWS = f"""
SELECT {month("paid_dttm")} AS partition_month, count(*) AS n_rows,
       count(*) FILTER (utc_created_dttm >= TIMESTAMP '2024-05-20') AS n_new, {TOTAL_AMOUNT_SQL},
       CASE WHEN n_new > 0 THEN TIMESTAMP '2024-07-01 03:00:00'
            ELSE TIMESTAMP '2024-05-20 03:00:00' END AS utc_upload_dttm
FROM (SELECT DISTINCT {PAYMENT_COLUMNS_SQL} FROM ods_payments)
WHERE paid_dttm IS NOT NULL AND utc_created_dttm IS NOT NULL
GROUP BY 1
"""

INCREMENTAL_RUNS = f"""
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-04-01 12:00:00', TIMESTAMP '2024-07-01 12:00:00',
                                  INTERVAL 3 MONTH)) AS run_time
),
marks AS (
    SELECT *, lag(mark_after) OVER (ORDER BY run_time) AS mark_before
    FROM (
        SELECT run_time, max(utc_created_dttm) AS mark_after
        FROM runs LEFT JOIN ods_payments ON utc_upload_dttm <= run_time GROUP BY 1
    )
),
extracted AS (
    SELECT run_time, {PAYMENT_COLUMNS_SQL} FROM marks JOIN ods_payments ON utc_upload_dttm <= run_time
    WHERE utc_created_dttm >= coalesce(mark_before, utc_created_dttm)
),
first_seen AS (SELECT min(run_time) AS run_time FROM extracted GROUP BY {PAYMENT_COLUMNS_SQL})
SELECT CAST(run_time AS DATE) AS run_dt, mark_before, mark_after,
       (SELECT count(*) FROM extracted e WHERE e.run_time = m.run_time) AS n_extracted,
       (SELECT count(*) FROM first_seen f WHERE f.run_time <= m.run_time) AS n_stored
FROM marks m
"""

PAYMENTS_WITH_FEE = f"""
{LANDED_CTE}
SELECT {PAYMENT_COLUMNS_SQL}, CAST(NULL AS DECIMAL(12, 2)) AS fee,
       TIMESTAMP '2024-06-01 03:00:00' AS utc_upload_dttm
FROM landed WHERE utc_created_dttm < TIMESTAMP '2024-05-20'
UNION
SELECT {PAYMENT_COLUMNS_SQL}, fee, {LOAD_TIMESTAMP_SQL} FROM landed WHERE utc_created_dttm >= TIMESTAMP '2024-05-20'
"""
