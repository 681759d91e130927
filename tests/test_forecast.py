"""The revenue forecast on sales made up for the test."""

import datetime as dt

from lakeledger.operators.forecast import forecast_revenue
from lakeledger.plans import dataset

TODAY = dt.date(2025, 12, 15)


def test_weekdays_repeat(spark):
    days = [TODAY - dt.timedelta(n) for n in range(70)]
    steady = [("North", day, 50.0 * (day.isoweekday() + (day <= TODAY - dt.timedelta(56)))) for day in days for _ in range(2)]
    rows = [*steady, (None, TODAY, 80.0), ("Old", days[60], 5.0), ("North", TODAY + dt.timedelta(1), 9.0), ("North", None, 9.0)]
    sales = spark.createDataFrame(rows, "region string, sale_date date, total_amount double")
    found = {(r.region, r.forecast_date): r for r in forecast_revenue(sales, TODAY).collect()}
    ahead = [TODAY + dt.timedelta(n) for n in range(1, 29)]
    assert set(found) == {(region, day) for region in ("North", None) for day in ahead}
    for day in ahead:
        north, other = found["North", day], found[None, day]
        assert north.expected_revenue == north.low_revenue == north.high_revenue == 100.0 * day.isoweekday()
        assert other.expected_revenue == (10.0 if day.weekday() == TODAY.weekday() else 0.0) and other.low_revenue == 0
    assert forecast_revenue(sales.limit(0), TODAY).isEmpty()


def test_four_weeks_for_every_region(spark, sf0001):
    found = dataset.forecast_revenue(spark, sf0001).collect()
    assert found and len(found) == 28 * len({r.region for r in found})
    assert all(r.low_revenue <= r.expected_revenue <= r.high_revenue for r in found)
