"""Copy the exports and add synthetic edge cases: nulls, duplicates, cycles and malformed lines."""

from __future__ import annotations

from pathlib import Path

import duckdb

_NULLABLE = "merchant_id account_id amount currency status channel note utc_created_dttm".split()

_SAMPLE_PAYMENTS_CLAUSE = "FROM t WHERE payment_id % 53 = 0"

_EDGE_CASE_PAYMENT_QUERIES = [
    *(
        f"SELECT * REPLACE (NULL AS {col_name}) {_SAMPLE_PAYMENTS_CLAUSE}"
        for col_name in _NULLABLE
    ),
    *[f"SELECT * {_SAMPLE_PAYMENTS_CLAUSE}"] * 2,
    f"SELECT * REPLACE ('' AS channel, 'NULL' AS note, ' eur' AS currency) {_SAMPLE_PAYMENTS_CLAUSE}",
    f"SELECT * REPLACE ('a/b=c ' AS channel, 9223372036854775807 AS payment_id) {_SAMPLE_PAYMENTS_CLAUSE}",
]
_NULL_DATE_QUERY = f"SELECT * REPLACE (NULL AS paid_dttm) {_SAMPLE_PAYMENTS_CLAUSE}"

_JSON_LINES = [
    "{}",
    "[1]",
    '{"payment_id": 1} and more',
    '{"payment_id": 1, "amount": 1.005}',
    '{"payment_id": 1, "tags": ["a", 1]}',
    '{"payment_id": 1, "Amount": 1, "attrs": {"a": "1", "b": "2"}, "tags": []}',
    '{"attrs": {"b": "2", "a": "1"}, "tags": [], "payment_id": 1}',
    '{"payment_id": 1, "attrs": {}, "utc_created_dttm": "2024-06-01T00:30:00+01:00"}',
]
_CSV_LINES = [
    '1,2024-03-01,1.,"",""""',
    "1,2024-03-01,1.001,EUR,",
    '1,2024-03-01,1,EUR,"open',
]
_PAYLOADS = [
    "not JSON",
    '{"rate_dt": "2023-02-30", "rates": {"USD": 9}}',
    '{"rate_dt": "2023-06-01", "rates": {"XTS": 2, "USD": "9", "usd": 9, "EUR": 9}}',
]


def _rows(texts: list[str], *sql_literals: str) -> list[str]:
    """Build one SELECT per (SQL literal, text) combination, each with a unique negative id."""
    pairs = [(literal, text) for literal in sql_literals for text in texts]
    return [
        f"SELECT {-n}, {literal}, '{text}'"
        for n, (literal, text) in enumerate(pairs, 1)
    ]


_EXTRA_ROWS_BY_TABLE = {
    "ods_payments": [*_EDGE_CASE_PAYMENT_QUERIES, _NULL_DATE_QUERY],
    "payment_batch": [*_EDGE_CASE_PAYMENT_QUERIES, _NULL_DATE_QUERY],
    "payment_deliveries": [
        *_EDGE_CASE_PAYMENT_QUERIES,
        f"SELECT * REPLACE (DATE '2024-05-01' AS delivered_dt) FROM ({_NULL_DATE_QUERY})",
    ],
    "legacy_charges": [
        "SELECT * REPLACE (-charge_no AS charge_no, NULL AS charged_dttm, '' AS memo) "
        "FROM t WHERE charge_no % 53 = 0"
    ],
    "landing_lines": _rows(
        _JSON_LINES, "'ods/crm/a_b_2024-04-10.json'", "'raw/crm/a_2024-02-30.json'"
    ),
    "settlement_lines": _rows(_CSV_LINES, "'odd.csv'"),
    "rate_payloads": _rows(_PAYLOADS, "TIMESTAMP '2023-06-02 23:00:00'"),
    "merchant_docs": [
        "SELECT * REPLACE ('z' || doc_oid AS doc_oid, merchant_id AS parent_id, NULL AS address, "
        "[NULL] AS terminals) FROM t WHERE merchant_id % 53 = 0"
    ],
    "account_changes": [
        "SELECT * FROM t WHERE change_id % 53 = 0",
        "SELECT * REPLACE (-change_id AS change_id, NULL AS changed_dttm, account_id + 1 AS "
        "account_id, account_id + 1 AS merged_into_id) FROM t WHERE change_id % 53 = 1",
    ],
    "tariff_snapshots": [
        "SELECT * REPLACE (DATE '2024-01-15' AS snapshot_dt, NULL AS plan_code) "
        "FROM t WHERE merchant_id % 2 = 0 AND snapshot_dt = DATE '2024-01-01'"
    ],
    "orders": [
        "SELECT * REPLACE (-1 AS o_orderkey, NULL AS o_orderdate) FROM t LIMIT 1"
    ],
    "events": ["SELECT * FROM t WHERE event_id % 53 = 0"],
    "landing_repairs": [],
    "lineitem": [],
    "customer": [],
    "nation": [],
}


def write_edge_case_exports(source_dir: str, output_dir: Path) -> None:
    with duckdb.connect() as connection:
        for table_name, queries in _EXTRA_ROWS_BY_TABLE.items():
            connection.execute(
                f"CREATE OR REPLACE TABLE t AS FROM '{source_dir}/{table_name}.parquet'"
            )
            connection.execute("CREATE OR REPLACE TABLE awkward AS FROM t")
            for query in queries:
                connection.execute(f"INSERT INTO awkward {query}")
            connection.execute(f"COPY awkward TO '{output_dir}/{table_name}.parquet'")
