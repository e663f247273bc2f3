"""DuckDB SQL for the expected results of the exact (non-approximate) plans in `audits`."""

from tierload.plans.shared_sql import (
    VALIDATED_LINES,
    LANDED_FIELD_TYPES,
    PAYMENT_COLUMNS_SQL,
    LANDED_CTE,
    month,
    overwrite_condition_sql,
)

_REPLACED_PREDICATE = overwrite_condition_sql("payment_batch")

MALFORMED_LINES = f"""
SELECT line_id, object_key, body, reason,
       CASE WHEN reason = 'bad_field' THEN misfit END AS field_name
FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

LANDING_CALENDAR = r"""
WITH landed AS (
    SELECT part.l AS layer_name, part.d AS database_name, part.t AS table_name,
           TRY_CAST(part.day AS DATE) AS landed_dt, count(*) AS n_lines
    FROM (
        SELECT regexp_extract(
            object_key, '^(raw|ods|mart)/([a-z0-9_]+)/([a-z0-9_]+)_(\d{4}-\d\d-\d\d)\.json$',
            ['l', 'd', 't', 'day']
        ) AS part
        FROM landing_lines
    )
    WHERE landed_dt IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS landed_dt
    FROM (SELECT min(landed_dt) AS first, max(landed_dt) AS last FROM landed)
)
SELECT layer_name, database_name, table_name, landed_dt, coalesce(n_lines, 0) AS n_lines,
       landed.n_lines IS NULL AS is_missing
FROM (SELECT DISTINCT layer_name, database_name, table_name FROM landed)
CROSS JOIN days
LEFT JOIN landed USING (layer_name, database_name, table_name, landed_dt)
"""

FIELD_KINDS_BY_FILE = f"""
SELECT object_key, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_kind,
       count(*) AS n_lines,
       list_contains(string_split('{PAYMENT_COLUMNS_SQL}, fee, attrs, tags', ', '), field_name) AS is_listed
FROM {LANDED_FIELD_TYPES} GROUP BY 1, 2, 3
"""

DISTINCT_LANDED_RECORDS = f"""
{LANDED_CTE}
SELECT min(line_id) AS first_line_id, payment_id, count(*) AS n_copies,
       CAST(len(attrs) AS INT) AS n_attrs, CAST(len(tags) AS INT) AS n_tags
FROM landed GROUP BY {PAYMENT_COLUMNS_SQL}, attrs, tags
"""

RECONCILED_DAYS = f"""
{LANDED_CTE},
arrived AS (SELECT {PAYMENT_COLUMNS_SQL} FROM landed),
stored AS (SELECT {PAYMENT_COLUMNS_SQL} FROM ods_payments)
SELECT CAST(utc_created_dttm AS DATE) AS created_dt, count(*) FILTER (side = 'both') AS n_both,
       count(*) FILTER (side = 'landed') AS n_landed_only,
       count(*) FILTER (side = 'stored') AS n_stored_only, bool_or(side <> 'both') AS needs_reload
FROM (
    SELECT *, 'both' AS side FROM (FROM arrived INTERSECT FROM stored)
    UNION ALL SELECT *, 'landed' FROM (FROM arrived EXCEPT FROM stored)
    UNION ALL SELECT *, 'stored' FROM (FROM stored EXCEPT FROM arrived)
)
WHERE created_dt BETWEEN DATE '2024-04-15' AND DATE '2024-05-31' GROUP BY 1
"""

RESTATEMENT_PREVIEW = f"""
WITH stored AS (
    SELECT {month("paid_dttm")} AS partition_month, sum(copies) AS n_stored,
           sum(copies) FILTER (replaced) AS n_removed,
           sum(copies - 1) FILTER (NOT replaced) AS n_surplus
    FROM (
        SELECT *, {_REPLACED_PREDICATE} AS replaced
        FROM (SELECT *, count(*) AS copies FROM ods_payments GROUP BY ALL)
    )
    GROUP BY 1
),
batch AS (
    SELECT {month("paid_dttm")} AS partition_month, count(*) AS n_added
    FROM (SELECT DISTINCT * FROM payment_batch WHERE paid_dttm IS NOT NULL) GROUP BY 1
)
SELECT *, n_stored - n_removed - n_collapsed + n_added AS n_after
FROM (
    SELECT partition_month,
           CASE WHEN n_added > 0 THEN 'rewritten'
                WHEN partition_month BETWEEN (SELECT min(partition_month) FROM batch)
                                         AND (SELECT max(partition_month) FROM batch) THEN 'gap'
                ELSE 'untouched' END AS month_action,
           CAST(coalesce(n_stored, 0) AS BIGINT) AS n_stored,
           CAST(coalesce(n_removed, 0) AS BIGINT) AS n_removed,
           CAST(CASE WHEN n_added > 0 THEN coalesce(n_surplus, 0) ELSE 0 END AS BIGINT)
               AS n_collapsed,
           coalesce(n_added, 0) AS n_added
    FROM stored FULL JOIN batch USING (partition_month)
)
"""

RESTATED_KEYS = f"""
WITH old AS (SELECT DISTINCT {PAYMENT_COLUMNS_SQL} FROM ods_payments WHERE {_REPLACED_PREDICATE}),
new AS (SELECT DISTINCT * FROM payment_batch WHERE paid_dttm IS NOT NULL)
SELECT payment_id,
       CASE WHEN n_old IS NULL THEN 'added' WHEN n_new IS NULL THEN 'dropped' ELSE 'changed' END
           AS change_kind,
       coalesce(n_old, 0) AS n_old, coalesce(n_new, 0) AS n_new,
       CAST(old_amount AS DECIMAL(22, 2)) AS old_amount,
       CAST(new_amount AS DECIMAL(22, 2)) AS new_amount
FROM (SELECT payment_id, count(*) AS n_old, sum(amount) AS old_amount FROM old GROUP BY 1)
FULL JOIN (SELECT payment_id, count(*) AS n_new, sum(amount) AS new_amount FROM new GROUP BY 1)
    USING (payment_id)
WHERE payment_id IN (
    SELECT payment_id FROM ((FROM old EXCEPT FROM new) UNION ALL (FROM new EXCEPT FROM old))
)
"""

STALE_COPIES = f"""
SELECT payment_id, paid_dttm AS stale_paid_dttm, count(*) AS n_copies, batch_paid_dttm
FROM (SELECT * FROM ods_payments WHERE NOT {_REPLACED_PREDICATE})
JOIN (
    SELECT payment_id, max(paid_dttm) AS batch_paid_dttm FROM payment_batch
    WHERE paid_dttm IS NOT NULL GROUP BY 1
) USING (payment_id)
GROUP BY 1, 2, 4
"""

MONTH_INVENTORY = f"""
SELECT {month("paid_dttm")} AS partition_month, count(*) AS n_rows,
       count(*) - count(DISTINCT ({PAYMENT_COLUMNS_SQL}, utc_upload_dttm)) AS n_repeats,
       count(DISTINCT payment_id) AS n_payments, min(paid_dttm) AS first_paid_dttm,
       max(paid_dttm) AS last_paid_dttm,
       CAST(day(last_day(max(paid_dttm))) - count(DISTINCT day(paid_dttm)) AS INT) AS n_empty_days,
       count(DISTINCT utc_upload_dttm) AS n_loads, max(utc_upload_dttm) AS last_upload_dttm
FROM ods_payments GROUP BY 1
"""
