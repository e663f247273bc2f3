"""DuckDB reference queries that define the expected results of the `landings` plans."""

from tierload.plans.shared_sql import (
    PAYMENT_COLUMNS_SQL,
    parse_json_objects_sql,
    latest,
)

LANDED_DELIVERIES = f"""
SELECT 'raw/billing/payments_' || delivered_dt || '.json' AS object_key, {PAYMENT_COLUMNS_SQL}
FROM payment_deliveries
"""

LANDED_YESTERDAY = """
SELECT 'ods/billing/payments_2024-01-20.json' AS object_key, * FROM ods_payments
WHERE CAST(utc_created_dttm AS DATE) = DATE '2024-01-20'
"""

LANDED_MERCHANTS = """
SELECT 'raw/crm/merchants_2024-07-01.json' AS object_key, doc_oid,
       contact IS NOT NULL AS has_contact, address.geo.lon AS lon, CAST(len(tags) AS INT) AS n_tags,
       list_max(list_transform(terminals, lambda t: t.installed_dttm)) AS last_installed_dttm,
       about, utc_created_dttm
FROM merchant_docs
"""

_UPLOADS = f"""(
    SELECT *, 'raw/finance/fx_rates_' || (CAST(fetched_dttm AS DATE) - 1) || '.json' AS object_key
    FROM {parse_json_objects_sql("rate_payloads")} WHERE doc IS NOT NULL
)"""

LANDED_PAYLOADS = f"SELECT object_key, body FROM {latest(_UPLOADS, 'object_key', 'fetched_dttm', 'payload_id')}"

BATCH_IN_EACH_FORMAT = """
SELECT unnest(['csv', 'orc', 'parquet']) AS file_format, * FROM payment_batch
WHERE utc_created_dttm >= TIMESTAMP '2024-01-20'
"""
