import pytest
from tests.oracle import assert_same, duck


def test_duckdb_line_order_is_file_order(odd):
    _, rows = duck(odd, "SELECT count(*) FROM (SELECT row_number() OVER () - 1 AS a, file_row_number AS b "
                        f"FROM read_parquet('{odd}/raw_txns.parquet', file_row_number=true)) WHERE a <> b")
    assert rows[0][0] == 0
