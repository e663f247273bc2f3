"""DuckDB reference queries that define the expected results of the `dimensions` plans."""

from tierload.plans.shared_sql import latest, scd2_history_sql

DATED_CHANGES = "(SELECT * FROM account_changes WHERE changed_dttm IS NOT NULL)"

LATEST_ACCOUNT_STATES = f"""
SELECT account_id, change_id, changed_dttm, tier, city, email
FROM {latest(DATED_CHANGES, "account_id", "changed_dttm", "change_id")}
"""

TIER_AND_CITY_HISTORY = (
    f"SELECT *, valid_to IS NULL AS is_current FROM {scd2_history_sql('tier', 'city')}"
)

NUMBERED_TIER_HISTORY = f"""
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY valid_from) AS INT) AS version_no,
       tier, valid_from, valid_to
FROM {scd2_history_sql("tier")}
"""

# Cross join of merchants and snapshot dates, with the tariff in the current and previous snapshots.
_TARIFF_GRID = """(
    SELECT snapshot_dt, merchant_id, t.snapshot_dt IS NOT NULL AS present, plan_code, fee_rate,
           lag(present) OVER in_order AS was_present, lag(plan_code) OVER in_order AS old_plan_code,
           lag(fee_rate) OVER in_order AS old_fee_rate
    FROM (SELECT DISTINCT snapshot_dt FROM tariff_snapshots)
    CROSS JOIN (SELECT DISTINCT merchant_id FROM tariff_snapshots)
    LEFT JOIN (SELECT DISTINCT * FROM tariff_snapshots) t USING (snapshot_dt, merchant_id)
    WINDOW in_order AS (PARTITION BY merchant_id ORDER BY snapshot_dt)
)"""

_TARIFF_CHANGED_CONDITION = """(
    present IS DISTINCT FROM was_present
    OR plan_code IS DISTINCT FROM old_plan_code OR fee_rate IS DISTINCT FROM old_fee_rate
)"""

TARIFF_HISTORY = f"""
SELECT merchant_id, valid_from, valid_to, plan_code, fee_rate
FROM (
    SELECT *, snapshot_dt AS valid_from,
           lead(snapshot_dt) OVER (PARTITION BY merchant_id ORDER BY snapshot_dt) AS valid_to
    FROM {_TARIFF_GRID} WHERE {_TARIFF_CHANGED_CONDITION}
)
WHERE present
"""

TARIFF_CHANGES = f"""
SELECT snapshot_dt, merchant_id,
       CASE WHEN NOT was_present THEN 'added' WHEN NOT present THEN 'removed' ELSE 'changed' END
           AS change_kind,
       old_plan_code, plan_code AS new_plan_code, old_fee_rate, fee_rate AS new_fee_rate
FROM {_TARIFF_GRID} WHERE was_present IS NOT NULL AND {_TARIFF_CHANGED_CONDITION}
"""

_CHANGES_BY_MONTH_END = """(
    SELECT * FROM account_changes JOIN (
        SELECT last_day(first_day) AS month_end
        FROM generate_series(DATE '2023-01-01', DATE '2024-06-01', INTERVAL 1 MONTH) m(first_day)
    ) ON CAST(changed_dttm AS DATE) <= month_end
)"""

TIERS_AT_MONTH_ENDS = f"""
SELECT month_end, tier, count(*) AS n_accounts
FROM {latest(_CHANGES_BY_MONTH_END, "month_end, account_id", "changed_dttm", "change_id")}
GROUP BY 1, 2
"""

PAYMENTS_WITH_ACCOUNT_VERSION = f"""
SELECT p.payment_id, p.account_id, p.paid_dttm, p.amount, c.tier, c.city,
       c.change_id IS NOT NULL AS has_version
FROM ods_payments p
ASOF LEFT JOIN {latest(DATED_CHANGES, "account_id, changed_dttm", "change_id")} c
    ON p.account_id = c.account_id AND p.paid_dttm >= c.changed_dttm
"""

ROWS_BY_SURVIVOR = f"""
WITH RECURSIVE pointers AS MATERIALIZED (
    SELECT account_id, merged_into_id
    FROM {latest("account_changes", "account_id", "changed_dttm", "change_id")}
),
reached(account_id, node) AS (
    SELECT account_id, coalesce(merged_into_id, account_id) FROM pointers
    UNION
    SELECT r.account_id, p.merged_into_id FROM reached r JOIN pointers p ON p.account_id = r.node
    WHERE p.merged_into_id IS NOT NULL
),
ends AS (
    SELECT node FROM reached WHERE node = account_id
    UNION SELECT node FROM reached WHERE node NOT IN (SELECT account_id FROM pointers)
),
survivors AS (
    SELECT account_id, min(node) AS survivor_id FROM reached JOIN ends USING (node) GROUP BY 1
)
SELECT survivor_id, count(DISTINCT account_id) AS n_accounts, count(payment_id) AS n_rows
FROM survivors LEFT JOIN ods_payments USING (account_id) GROUP BY 1
"""

# Surrogate key values are arbitrary, so they are excluded from the result.
MERCHANTS_WITH_SURROGATE_KEYS = f"""
WITH runs AS (SELECT DISTINCT snapshot_dt FROM tariff_snapshots),
facts AS (
    SELECT merchant_id, min(snapshot_dt) AS first_run, count(*) AS n_facts
    FROM ods_payments ASOF JOIN runs ON CAST(utc_upload_dttm AS DATE) <= snapshot_dt
    WHERE merchant_id IS NOT NULL GROUP BY 1
),
described AS (SELECT merchant_id, min(snapshot_dt) AS described_dt FROM tariff_snapshots GROUP BY 1)
SELECT merchant_id, least(first_run, described_dt) AS keyed_dt, described_dt, plan_code, fee_rate,
       coalesce(n_facts, 0) AS n_facts
FROM described
JOIN {latest("tariff_snapshots", "merchant_id", "snapshot_dt")} USING (merchant_id)
FULL JOIN facts USING (merchant_id)
"""
