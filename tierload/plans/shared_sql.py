"""DuckDB SQL fragments shared by the expected-result queries."""

PAYMENT_COLUMNS_SQL = (
    "payment_id, merchant_id, account_id, paid_dttm, amount, currency, status, channel, note, "
    "utc_created_dttm"
)

LOAD_TIMESTAMP_SQL = "TIMESTAMP '2024-07-01 03:00:00' AS utc_upload_dttm"

TOTAL_AMOUNT_SQL = "CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount"

TIMESTAMPED_BATCH = f"(SELECT *, {LOAD_TIMESTAMP_SQL} FROM payment_batch)"

TIMESTAMPED_DELIVERIES = """(
    SELECT *, CAST(delivered_dt AS TIMESTAMP) + INTERVAL 3 HOUR AS utc_upload_dttm
    FROM payment_deliveries
)"""


def month(column: str) -> str:
    return f"CAST(date_trunc('month', {column}) AS DATE)"


def with_partition_month_sql(relation: str, column: str = "paid_dttm") -> str:
    return f"SELECT *, {month(column)} AS partition_month FROM {relation}"


def latest(relation: str, key: str, *order_by: str) -> str:
    """Select the latest row per key, ranked by `order_by` descending with nulls last."""
    order_clause = ", ".join(f"{name} DESC NULLS LAST" for name in order_by)
    rank = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_clause})"
    return f"(SELECT * FROM {relation} QUALIFY {rank} = 1)"


def overwrite_condition_sql(batch: str, column: str = "paid_dttm") -> str:
    """Build a predicate for rows in the batch's time range and in a month present in the batch."""
    return f"""coalesce(
        {column} BETWEEN (SELECT min({column}) FROM {batch}) AND (SELECT max({column}) FROM {batch})
        AND {month(column)} IN (SELECT {month(column)} FROM {batch}),
        false
    )"""


def period_load_sql(target: str, batch: str, column: str = "paid_dttm") -> str:
    """Select the table contents after a period load. `target` and `batch` need the same columns."""
    in_batch_months = (
        f"coalesce({month(column)} IN (SELECT {month(column)} FROM {batch}), false)"
    )
    return f"""(
        SELECT * FROM {target} WHERE NOT {in_batch_months}
        UNION ALL (
            SELECT * FROM {target} WHERE {in_batch_months} AND NOT {overwrite_condition_sql(batch, column)}
            UNION
            SELECT * FROM {batch} WHERE {column} IS NOT NULL
        )
    )"""


def retained_rows_sql(relation: str, batches: str, later_batch_condition: str) -> str:
    """Select the rows of `relation` that no later batch in `batches` overwrites.

    `later_batch_condition` refers to the row as `r` and to the batch as `b`.
    """
    return f"""(
        SELECT r.* FROM {relation} r
        WHERE NOT EXISTS (
            SELECT 1 FROM (
                SELECT delivered_dt, min(paid_dttm) AS lo, max(paid_dttm) AS hi,
                       list(DISTINCT {month("paid_dttm")}) AS months
                FROM {batches} GROUP BY 1
            ) b
            WHERE {later_batch_condition} AND r.paid_dttm BETWEEN b.lo AND b.hi
              AND list_contains(b.months, {month("r.paid_dttm")})
        )
    )"""


def scd2_history_sql(*tracked_columns: str) -> str:
    """Select the SCD Type 2 account history for the tracked columns."""
    deduplicated_changes = latest(
        "(SELECT * FROM account_changes WHERE changed_dttm IS NOT NULL)",
        "account_id, changed_dttm",
        "change_id",
    )
    has_changed = " OR ".join(
        f"{name} IS DISTINCT FROM lag({name}) OVER in_order" for name in tracked_columns
    )
    return f"""(
        SELECT account_id, changed_dttm AS valid_from, lead(changed_dttm) OVER in_order AS valid_to,
               {", ".join(tracked_columns)}
        FROM (
            SELECT * FROM {deduplicated_changes}
            WINDOW in_order AS (PARTITION BY account_id ORDER BY changed_dttm)
            QUALIFY row_number() OVER in_order = 1 OR {has_changed}
        )
        WINDOW in_order AS (PARTITION BY account_id ORDER BY changed_dttm)
    )"""


def parse_json_objects_sql(table: str) -> str:
    """Add a `doc` column containing `body` if it is a single JSON object, otherwise null.

    DuckDB reads the first value of a duplicate key, so such objects are rebuilt to keep the last.
    """
    deduplicated_json = """'{' || array_to_string(list_transform(
        list_filter(range(1, len(names) + 1), lambda i: NOT list_contains(names[i + 1:], names[i])),
        lambda i: to_json(names[i]) || ':' || members[i]), ',') || '}'"""
    return f"""(
        SELECT * EXCLUDE (written, names, members),
               CASE WHEN len(names) > len(list_distinct(names)) THEN {deduplicated_json}
                    ELSE written END AS doc
        FROM (
            SELECT *, json_keys(written) AS names, json_extract(written, '$.*') AS members
            FROM (
                SELECT *, CASE WHEN json_valid(body)
                                AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                               THEN body END AS written
                FROM {table}
            )
        )
    )"""


def _json_type_sql(name: str) -> str:
    return f"json_type(doc, '$.{name}')"


def _extract_text(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


def _extract_integer(name: str) -> str:
    value = f"TRY_CAST({_extract_text(name)} AS BIGINT)"
    return f"CASE WHEN {_json_type_sql(name)} IN ('BIGINT', 'UBIGINT') THEN {value} END"


def _extract_decimal(name: str, precision: int = 12) -> str:
    """Extract a decimal from the raw line, since DuckDB parses JSON fractions as doubles."""
    literal = (
        rf"""regexp_extract_all(body, '"{name}"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1)[-1]"""
    )
    value = f"TRY_CAST({literal} AS DECIMAL({precision}, 2))"
    rounds_to_zero = f"{value} = 0 AND regexp_matches({literal}, '^[-0.]*[1-9]')"
    return f"""CASE WHEN {_json_type_sql(name)} IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND NOT ({rounds_to_zero})
                     AND {value} = TRY_CAST({literal} AS DECIMAL(38, 20)) THEN {value} END"""


def _extract_string(name: str) -> str:
    return (
        f"CASE WHEN {_json_type_sql(name)} = 'VARCHAR' THEN {_extract_text(name)} END"
    )


def _extract_timestamp(name: str) -> str:
    pattern = r"(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d{1,6})?)"
    pattern += r"(?:Z|([+-])(\d\d):(\d\d))?"
    local_timestamp, sign, hours, minutes = (
        f"regexp_extract({_extract_text(name)}, '^{pattern}$', {group})"
        for group in range(1, 5)
    )
    offset = f"TRY_CAST({sign} || {hours} AS INT) * 60 + TRY_CAST({sign} || {minutes} AS INT)"
    return (
        f"TRY_CAST({local_timestamp} AS TIMESTAMP) - to_minutes(coalesce({offset}, 0))"
    )


def _extract_string_collection(
    name: str, json_type: str, elements_path: str, value: str
) -> str:
    all_strings = f"len(list_filter(json_type(doc, '{elements_path}'), lambda k: k <> 'VARCHAR')) = 0"
    return f"CASE WHEN {_json_type_sql(name)} = '{json_type}' AND {all_strings} THEN {value} END"


_ATTRS = """list_sort(list_zip(json_keys(doc, '$.attrs'), json_extract_string(doc, '$.attrs.*')))"""

_LANDED_FIELDS = {
    **{
        name: _extract_integer(name)
        for name in ("payment_id", "merchant_id", "account_id")
    },
    "paid_dttm": _extract_timestamp("paid_dttm"),
    "amount": _extract_decimal("amount"),
    **{
        name: _extract_string(name)
        for name in ("currency", "status", "channel", "note")
    },
    "utc_created_dttm": _extract_timestamp("utc_created_dttm"),
    "fee": _extract_decimal("fee"),
    "attrs": _extract_string_collection("attrs", "OBJECT", "$.attrs.*", _ATTRS),
    "tags": _extract_string_collection(
        "tags", "ARRAY", "$.tags[*]", "json_extract_string(doc, '$.tags[*]')"
    ),
}

_INVALID_FIELD_CASES = " ".join(
    f"WHEN {_json_type_sql(name)} <> 'NULL' AND {name} IS NULL THEN '{name}'"
    for name in _LANDED_FIELDS
)


def validated_lines_sql(table: str, amount_precision: int = 12) -> str:
    """Select each non-blank line with its parsed fields and its rejection reason, if any."""
    fields = _LANDED_FIELDS | {"amount": _extract_decimal("amount", amount_precision)}
    select_list = ", ".join(f"{value} AS {name}" for name, value in fields.items())
    return f"""(
        SELECT *, CASE WHEN doc IS NULL THEN 'not_object'
                       WHEN coalesce({_json_type_sql("payment_id")}, 'NULL') = 'NULL' THEN 'no_key'
                       WHEN misfit IS NOT NULL THEN 'bad_field' END AS reason
        FROM (
            SELECT *, CASE {_INVALID_FIELD_CASES} END AS misfit
            FROM (SELECT *, {select_list} FROM {parse_json_objects_sql(table)})
        )
        WHERE trim(body, ' ') <> ''
    )"""


VALIDATED_LINES = validated_lines_sql("landing_lines")

# WITH clause that exposes the valid records as `landed`.
LANDED_CTE = f"WITH landed AS MATERIALIZED (SELECT * FROM {VALIDATED_LINES} WHERE reason IS NULL)"

# One row per top-level field of each landed line that is a JSON object.
LANDED_FIELD_TYPES = f"""(
    SELECT object_key, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM {parse_json_objects_sql("landing_lines")}
)"""

_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"][^,]*|)'] * 5)

# Valid settlement records, deduplicated.
SETTLEMENTS = rf"""(
    WITH split AS (
        SELECT regexp_extract(body, '^{_CSV_LINE_PATTERN}$', ['a', 'b', 'c', 'd', 'e']) AS f
        FROM settlement_lines
    ),
    texts AS (
        SELECT list_transform(
            [f.a, f.b, f.c, f.d, f.e],
            lambda x: nullif(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        ) AS t
        FROM split
    )
    SELECT DISTINCT TRY_CAST(t[1] AS BIGINT) AS payment_id, TRY_CAST(t[2] AS DATE) AS settled_dt,
           TRY_CAST(t[3] AS DECIMAL(12, 2)) AS amount, t[4] AS currency, t[5] AS remark
    FROM texts
    WHERE regexp_full_match(t[1], '-?\d+') AND regexp_full_match(t[2], '\d{{4}}-\d\d-\d\d')
      AND regexp_full_match(t[3], '-?\d*(\.\d{{0,2}}0*)?')
      AND payment_id IS NOT NULL AND settled_dt IS NOT NULL AND amount IS NOT NULL
)"""
