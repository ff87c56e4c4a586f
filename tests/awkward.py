"""Generate synthetic edge-case test data from the sample tables."""

from pathlib import Path

from tests.comparison import connect

# Non-nullable columns per table. Nulls may be injected into any other column.
NON_NULL_COLUMNS = {
    "pos_location": "location_id",
    "menu": "menu_id",
    "truck": "truck_id",
    "pages": "page_id",
    "run_results": "model_execution_id unique_id invocation_id generated_at created_at status"
    " resource_type",
    "franchise": "franchise_id",
    "test_configs": "test_id",
    "customer_loyalty": "customer_id",
    "order_header": "order_id loaded_at",
    "order_detail": "order_detail_id",
    "customer_transactions": "transaction_id",
    "metric_history": "id full_table_name metric_name bucket_end updated_at metric_properties"
    " created_at",
    "column_snapshots": "column_state_id full_column_name full_table_name column_name"
    " ordinal_position detected_at created_at",
}
UNIQUE_KEY_TABLES = ("pos_location", "menu", "truck", "pages", "run_results")

# Each (n, SQL expression) pair replaces the value in about one in n rows. n = 3 creates a hot key.
REPLACEMENTS = {
    "order_header": {
        "truck_id": [(3, "7")],
        "customer_id": [(3, "(SELECT min(customer_id) FROM customer_loyalty)")],
        "order_ts": [
            (5, "order_ts + INTERVAL 750 MILLISECONDS"),
            (97, "TIMESTAMP '2022-03-13 02:30:00'"),
            (101, "TIMESTAMP '2021-01-31 23:59:59'"),
        ],
        "order_tax_amount": [(53, "'0.00005'"), (59, "'1e3'"), (61, "'2' || chr(10)")],
        "served_ts": [(67, "'2022-02-30 10:00:00'")],
    },
    "order_detail": {"order_id": [(3, "(SELECT min(order_id) FROM order_header)")]},
    "customer_loyalty": {
        "phone_number": [(11, "phone_number || chr(10)")],
        "last_name": [(13, "'😀'"), (17, """'a"b' || chr(13) || chr(10) || '\\'""")],
    },
    "customer_transactions": {
        "customer_id": [(3, "1")],
        "terminal_id": [(3, "1")],
        "tx_datetime": [(2, "DATE '2022-05-10' + tx_datetime::TIME")],
    },
    "metric_history": {"full_table_name": [(3, "'A.B.HOT'")]},
    "column_snapshots": {"full_table_name": [(3, "'hot'")]},
    "run_results": {
        "unique_id": [(3, "'hot'")],
        "message": [
            (7, "'😀 at e0001' || chr(10) || 'E12345 and e9999, E0002 TimeOut'")
        ],
        "adapter_response": [(19, "adapter_response || ' x'"), (23, "'null'")],
    },
}


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Copy the sample tables, injecting hot keys, edge-case values, nulls and duplicate rows."""
    with connect(sample_dir) as connection:
        for table, non_null_columns in NON_NULL_COLUMNS.items():
            key = non_null_columns.split()[0]
            select_exprs = []
            for column in connection.table(table).columns:
                cases = [] if column in non_null_columns.split() else [(29, "NULL")]
                cases += REPLACEMENTS.get(table, {}).get(column, [])
                when_clauses = " ".join(
                    f"WHEN hash(concat({key}, '{column}')) % {modulus} = 0 THEN {value}"
                    for modulus, value in cases
                )
                column_expr = (
                    f'CASE {when_clauses} ELSE "{column}" END'
                    if cases
                    else f'"{column}"'
                )
                select_exprs.append(f'{column_expr} AS "{column}"')
            query = f"SELECT {', '.join(select_exprs)} FROM {table}"
            if table not in UNIQUE_KEY_TABLES:
                query += f" UNION ALL {query} WHERE hash({key}) % 10 = 0"
            connection.sql(f"COPY ({query}) TO '{output_dir / table}.parquet'")
    return str(output_dir)


def write_empty_tables(sample_dir: str, output_dir: Path) -> str:
    """Write empty tables with the same schemas as the sample tables."""
    with connect(sample_dir) as connection:
        for table in NON_NULL_COLUMNS:
            connection.sql(
                f"COPY (FROM {table} LIMIT 0) TO '{output_dir / table}.parquet'"
            )
    return str(output_dir)
