"""DuckDB SQL for the expected results of the plan in `configured`."""

from tierload.plans.shared_sql import PAYMENT_COLUMNS_SQL


def _sizes(payments_table: str) -> str:
    paid_merchants_sql = f"SELECT merchant_id FROM {payments_table} INTERSECT SELECT merchant_id FROM merchant_docs"
    return f"""(VALUES
        ('raw_merchants', false, (SELECT count(*) FROM merchant_docs)),
        ('ods_merchants', false, (SELECT count(DISTINCT merchant_id) FROM merchant_docs)),
        ('raw_payments', true, (SELECT count(*) FROM {payments_table})),
        ('ods_payments', true, (SELECT count(*) FROM (SELECT DISTINCT {PAYMENT_COLUMNS_SQL} FROM {payments_table}))),
        ('mart_merchants', true, (SELECT count(merchant_id) FROM ({paid_merchants_sql}))),
        ('export', true, (SELECT count(merchant_id) FROM ({paid_merchants_sql})))
    ) sizes(load_name, needs_payments, n_rows)"""


DEPENDENT_LOAD_OUTCOMES = f"""
SELECT run_no, load_name, outcome, n_rows,
       CASE WHEN n_rows > 0 THEN make_timestamp(2024, 7, loaded_in, 3, 0, 0) END AS utc_upload_dttm
FROM (
    SELECT 1 AS run_no, load_name, 'loaded' AS outcome, n_rows, 1 AS loaded_in
    FROM {_sizes("payment_batch")}
    UNION ALL
    SELECT 2, load_name,
           CASE WHEN load_name = 'raw_payments' THEN 'failed'
                WHEN needs_payments THEN 'skipped' ELSE 'loaded' END,
           if(load_name = 'export', 0, n_rows), if(needs_payments, 1, 2)
    FROM {_sizes("payment_batch")}
    UNION ALL
    SELECT 3, load_name, if(needs_payments, 'loaded', 'kept'), n_rows, if(needs_payments, 3, 2)
    FROM {_sizes("payment_deliveries")}
)
"""
