"""Jobs compared with independent DuckDB statements over the same tables (sf0.01)."""

import math
import os

import duckdb
import pytest

from ledgerline.plans import oracle_sql as sql, orders

TABLES = ("retail_orders", "user_accounts", "cities", "zone_countries")


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, 'sf0.01', t)}.parquet')")
    return con


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= 1e-6 + 1e-9 * abs(b)
    return a == b


CONCENTRATION_SQL = """
WITH per AS (SELECT customer_id, count(*) AS rows,
                    sum(CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS amount_total
             FROM retail_orders GROUP BY customer_id)
SELECT customer_id, rows FROM per ORDER BY rows DESC, customer_id ASC NULLS LAST LIMIT 10
"""


def test_customer_concentration(spark, duck, data_dir):
    got = orders.orders_customer_concentration(spark, os.path.join(data_dir, "sf0.01")).collect()
    want = duck.execute(CONCENTRATION_SQL).fetchall()
    assert [(r["customer_id"], r["rows"]) for r in got] == [tuple(w) for w in want]
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert 0 < got[0]["row_share"] <= 1
