"""Prices and demand on a few made-up orders."""

import pytest
from conftest import log_line

from salesrank.plans import prices


def test_response_is_the_slope_over_days_and_prices(spark, scratch):
    # Made-up orders: A sells 10, 8 and 3 units a day at 100, 110 and 130; B has one price only.
    sold = [(1, "A,4,100"), (1, "A,6,100,B,1,50"), (2, "A,8,110"), (3, "A,3,130,B,7,50")]
    rows = [("f", i, log_line(f";act=order;plist={items};", f"{day:02d}/Mar/2031:10:00:00 +0800")) for i, (day, items) in enumerate(sold)]
    schema = "log_file string, byte_offset bigint, value string"
    # Both tables hold the first line: it counts once.
    spark.createDataFrame(rows[:3], schema).write.parquet(f"{scratch}/order_history.parquet")
    spark.createDataFrame([rows[0], rows[3]], schema).write.parquet(f"{scratch}/weblog.parquet")
    found = {r.pid: tuple(r)[1:] for r in prices.price_response(spark, scratch).collect()}
    assert found["B"] == (50, 50, 8, None)
    assert found["A"][:3] == (100, 130, 21)
    # Prices are -13 1/3, -3 1/3 and 16 2/3 from their mean, units 3, 1 and -4.
    assert found["A"][3] == pytest.approx(-110 / (1400 / 3))
