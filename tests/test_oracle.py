"""The Spark leaderboard against the plain-join SQL run by DuckDB."""

import os

import duckdb
import pytest

from orderpulse.plans.leaderboard_sql import PRODUCT_LEADERBOARDS_SQL
from orderpulse.plans.leaderboards import product_leaderboards

KEY = ["country", "product", "material"]


def rows_of(records):
    return sorted((tuple(r[k] for k in KEY), int(r["total_quantity"]), float(r["total_amount"]),
                   int(r["quantity_rank"]), int(r["revenue_rank"])) for r in records)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaderboard_matches_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW order_events AS SELECT * FROM '{base}/order_events.parquet'")
    ref = con.execute(PRODUCT_LEADERBOARDS_SQL).df().to_dict("records")
    got = [r.asDict() for r in product_leaderboards(spark, base).collect()]
    assert rows_of(got) == rows_of(ref)
