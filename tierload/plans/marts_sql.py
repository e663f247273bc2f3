"""DuckDB reference queries that define the expected results of the `marts` plans."""

from tierload.plans.documents_sql import CURRENT_MERCHANTS
from tierload.plans.shared_sql import (
    LOAD_TIMESTAMP_SQL,
    SETTLEMENTS,
    TIMESTAMPED_BATCH,
    TOTAL_AMOUNT_SQL,
    period_load_sql,
    parse_json_objects_sql,
    latest,
    month,
)

MONTHLY_MERCHANT_TOTALS = f"""
SELECT {month("paid_dttm")} AS paid_month, merchant_id, currency, count(*) AS n_rows,
       count(DISTINCT payment_id) AS n_payments, {TOTAL_AMOUNT_SQL}, {LOAD_TIMESTAMP_SQL}
FROM ods_payments GROUP BY 1, 2, 3
"""

RESTATED_DAILY_TOTALS = f"""
SELECT paid_dt, currency, n_rows, total_amount,
       CASE WHEN {month("paid_dt")} IN (SELECT {month("paid_dttm")} FROM payment_batch)
            THEN TIMESTAMP '2024-07-01 03:00:00' ELSE TIMESTAMP '2024-06-01 04:00:00' END
           AS utc_upload_dttm,
       {month("paid_dt")} AS partition_month
FROM (
    SELECT CAST(paid_dttm AS DATE) AS paid_dt, currency, count(*) AS n_rows, {TOTAL_AMOUNT_SQL}
    FROM {period_load_sql("ods_payments", TIMESTAMPED_BATCH)}
    WHERE paid_dttm IS NOT NULL GROUP BY 1, 2
)
"""

CITY_TOTALS = f"""
SELECT {month("paid_dttm")} AS paid_month, m.doc_oid IS NOT NULL AS is_known,
       m.address.city AS city, currency, count(*) AS n_rows, {TOTAL_AMOUNT_SQL}
FROM ods_payments LEFT JOIN {CURRENT_MERCHANTS} m USING (merchant_id)
GROUP BY 1, 2, 3, 4
"""

MONTH_TO_DATE_TOTALS = f"""
SELECT *, CAST(sum(day_amount) OVER (
              PARTITION BY merchant_id, currency, {month("paid_dt")} ORDER BY paid_dt
          ) AS DECIMAL(22, 2)) AS month_to_date_amount
FROM (
    SELECT merchant_id, currency, CAST(paid_dttm AS DATE) AS paid_dt,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS day_amount
    FROM ods_payments WHERE paid_dttm < TIMESTAMP '2024-05-20' GROUP BY 1, 2, 3
)
"""

_LATEST_VERSIONS = latest(
    "ods_payments",
    "payment_id",
    "utc_created_dttm",
    "utc_upload_dttm",
    "amount",
    "currency",
)

SETTLEMENT_OUTCOMES = f"""
SELECT settled_dt, s.currency,
       CASE WHEN p.payment_id IS NULL THEN 'unknown_payment'
            WHEN upper(trim(s.currency, ' ')) IS DISTINCT FROM upper(trim(p.currency, ' '))
                THEN 'other_currency'
            WHEN s.amount IS DISTINCT FROM p.amount THEN 'other_amount'
            ELSE 'matched' END AS outcome,
       count(*) AS n_settlements, CAST(sum(s.amount) AS DECIMAL(22, 2)) AS total_amount
FROM {SETTLEMENTS} s LEFT JOIN {_LATEST_VERSIONS} p USING (payment_id)
GROUP BY 1, 2, 3
"""

BASE_CURRENCY_TOTALS = rf"""
WITH entries AS (
    SELECT payload_id, fetched_dttm, doc ->> 'rate_dt' AS written_dt,
           unnest(json_keys(doc, '$.rates')) AS code, unnest(json_extract(doc, '$.rates.*')) AS rate
    FROM {parse_json_objects_sql("rate_payloads")} WHERE json_type(doc, '$.rates') = 'OBJECT'
),
quotes AS (
    SELECT payload_id, fetched_dttm, code, TRY_CAST(written_dt AS DATE) AS rate_dt,
           TRY_CAST(rate AS DOUBLE) AS euros
    FROM entries
    WHERE regexp_full_match(written_dt, '\d{{4}}-\d\d-\d\d') AND rate_dt IS NOT NULL
      AND json_type(rate) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
),
converted AS (
    SELECT p.paid_dttm, p.amount * CASE WHEN p.code = 'EUR' THEN 1 ELSE q.euros END AS eur
    FROM (
        SELECT *, upper(trim(currency, ' ')) AS code FROM ods_payments WHERE paid_dttm IS NOT NULL
    ) p
    ASOF LEFT JOIN {latest("quotes", "code, rate_dt", "fetched_dttm", "payload_id")} q
        ON p.code = q.code AND CAST(p.paid_dttm AS DATE) >= q.rate_dt
)
SELECT {month("paid_dttm")} AS paid_month, count(*) AS n_rows,
       count(*) - count(eur) AS n_unconverted, coalesce(fsum(eur), 0) AS total_eur
FROM converted GROUP BY 1
"""
