"""DuckDB reference queries that define the expected results of the `documents` plans."""

from tierload.plans.shared_sql import LOAD_TIMESTAMP_SQL, latest, month

CURRENT_MERCHANTS = latest(
    "(SELECT * FROM merchant_docs WHERE merchant_id IS NOT NULL)",
    "merchant_id",
    "utc_created_dttm",
    "doc_oid",
)

RAW_MERCHANTS = f"""
SELECT doc_oid, merchant_id, merchant_name, contact.email AS email, address.city AS city,
       address.geo.lat AS lat, CAST(len(tags) AS INT) AS n_tags,
       CAST(len(terminals) AS INT) AS n_terminals, utc_created_dttm, {LOAD_TIMESTAMP_SQL}
FROM merchant_docs WHERE utc_created_dttm <= TIMESTAMP '2024-05-20'
"""

MERCHANTS_BY_MONTH = f"""
SELECT doc_oid, merchant_id, address.city AS city, CAST(len(terminals) AS INT) AS n_terminals,
       utc_created_dttm,
       CASE WHEN utc_created_dttm >= TIMESTAMP '2023-10-15' THEN TIMESTAMP '2024-07-01 03:00:00'
            ELSE TIMESTAMP '2024-01-20 03:00:00' END AS utc_upload_dttm,
       {month("utc_created_dttm")} AS partition_month
FROM merchant_docs WHERE utc_created_dttm IS NOT NULL
"""

TERMINALS = f"""
SELECT doc_oid, CAST(terminal_no AS INT) AS terminal_no, merchant_id, city,
       terminal.serial_no AS serial_no, terminal.model AS model,
       terminal.installed_dttm AS installed_dttm, {LOAD_TIMESTAMP_SQL}
FROM (
    SELECT doc_oid, generate_subscripts(terminals, 1) AS terminal_no, merchant_id,
           address.city AS city, unnest(terminals) AS terminal
    FROM merchant_docs
)
"""

MERCHANT_HIERARCHY = f"""
WITH RECURSIVE merchants AS MATERIALIZED (SELECT merchant_id, parent_id FROM {CURRENT_MERCHANTS}),
placed AS (
    SELECT merchant_id, merchant_id AS root_id, 0 AS depth FROM merchants
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT merchant_id FROM merchants)
    UNION ALL
    SELECT m.merchant_id, p.root_id, p.depth + 1
    FROM merchants m JOIN placed p ON m.parent_id = p.merchant_id
)
SELECT merchant_id, root_id, depth,
       CASE WHEN root_id IS NOT NULL THEN count(*) OVER (PARTITION BY root_id) END AS group_size
FROM merchants LEFT JOIN placed USING (merchant_id)
"""
