"""DuckDB SQL for the expected results of the plans in `corrections`."""

from tierload.plans.shared_sql import (
    VALIDATED_LINES,
    PAYMENT_COLUMNS_SQL,
    TIMESTAMPED_DELIVERIES,
    TOTAL_AMOUNT_SQL,
    validated_lines_sql,
    latest,
    month,
    retained_rows_sql,
)

LINES_AFTER_REPLAYS = f"""
WITH judged AS MATERIALIZED {VALIDATED_LINES},
mended AS MATERIALIZED (
    SELECT line_id, coalesce(r.body, j.body) AS body
    FROM judged j LEFT JOIN {latest("landing_repairs", "line_id", "sent_dttm", "repair_id")} r
        USING (line_id)
    WHERE reason IS NOT NULL
),
repaired AS MATERIALIZED (SELECT * FROM {validated_lines_sql("mended")} WHERE reason IS NULL),
unrepaired AS MATERIALIZED (SELECT * FROM mended ANTI JOIN repaired USING (line_id)),
widened AS MATERIALIZED (SELECT * FROM {validated_lines_sql("unrepaired", 18)} WHERE reason IS NULL)
SELECT line_id, 'loaded' AS outcome, {PAYMENT_COLUMNS_SQL}, TIMESTAMP '2024-07-01 03:00:00' AS utc_upload_dttm,
       NULL AS body
FROM judged WHERE reason IS NULL
UNION ALL SELECT line_id, 'repaired', {PAYMENT_COLUMNS_SQL}, TIMESTAMP '2024-07-02 03:00:00', NULL FROM repaired
UNION ALL SELECT line_id, 'widened', {PAYMENT_COLUMNS_SQL}, TIMESTAMP '2024-07-03 03:00:00', NULL FROM widened
UNION ALL BY NAME
SELECT line_id, 'quarantined' AS outcome, body FROM unrepaired ANTI JOIN widened USING (line_id)
"""


def _daily_totals_sql(state: str, delivery_filter: str) -> str:
    batches = f"(SELECT * FROM {TIMESTAMPED_DELIVERIES} WHERE paid_dttm IS NOT NULL AND {delivery_filter})"
    is_rewritten = f"coalesce({month('paid_dttm')} IN (SELECT {month('paid_dttm')} FROM {batches}), false)"
    return f"""
    SELECT '{state}' AS table_state, CAST(paid_dttm AS DATE) AS paid_dt, utc_upload_dttm,
           count(*) AS n_rows, {TOTAL_AMOUNT_SQL}
    FROM (
        SELECT * FROM ods_payments WHERE NOT {is_rewritten}
        UNION ALL (
            SELECT * FROM {retained_rows_sql("ods_payments", batches, "true")} WHERE {is_rewritten}
            UNION
            SELECT {PAYMENT_COLUMNS_SQL}, utc_upload_dttm
            FROM {retained_rows_sql(batches, batches, "b.delivered_dt > r.delivered_dt")}
        )
    )
    GROUP BY ALL"""


TOTALS_BEFORE_AND_AFTER_ROLLBACK = " UNION ALL ".join(
    [
        _daily_totals_sql("before", "true"),
        _daily_totals_sql("after", "delivered_dt <> DATE '2024-06-17'"),
    ]
)
