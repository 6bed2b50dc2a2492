"""Hourly series, sales forecasts and flight transfers, on small made-up rows."""

from __future__ import annotations

import math

import pytest

from lakeworks.plans import connections, series


def test_gaps_lie_on_a_line(spark):
    nan, hour = math.nan, series.HOUR_MS
    rows = [("a", 0, nan), ("a", hour, 1.0), ("a", hour + 5, 3.0), ("a", 2 * hour, math.inf), ("a", 5 * hour, 10.0), ("a", 7 * hour - 1, nan), (None, -1, 4.0)]
    readings = spark.createDataFrame(rows, "device string, arrival_time long, x double")
    found = [(r.device, round(r.hour.timestamp() / 3600), r.readings, r.x) for r in series.hourly_series(readings, ["x"]).orderBy("device", "hour").collect()]
    assert found == [(None, -1, 1, 4.0), ("a", 0, 1, None), ("a", 1, 2, 2.0), ("a", 2, 1, 4.0), ("a", 3, 0, 6.0), ("a", 4, 0, 8.0), ("a", 5, 1, 10.0), ("a", 6, 1, None)]
    assert series.hourly_series(readings.limit(0), ["x"]).count() == 0


def plain_forecast(sold: dict[int, int], last: int) -> list[float]:
    days = range(min(sold), last + 1)
    weight = {d: 0.5 ** ((last - d) / series.HALF_LIFE) for d in days}
    level = sum(weight[d] * sold.get(d, 0) for d in days) / sum(weight.values())
    same = lambda day: [d for d in days if (day - d) % 7 == 0]
    prior = series.WEEKDAY_PRIOR
    return [(sum(weight[d] * sold.get(d, 0) for d in same(day)) + prior * level) / (sum(weight[d] for d in same(day)) + prior) for day in range(last + 1, last + 8)]


def test_forecast_equals_a_plain_fit(spark):
    sold = {"new": {99: 4}, "steady": {d: 5 for d in range(100)}, "weekly": {d: 70 for d in range(3, 100, 7)}, "later": {100: 3}}
    sales = spark.createDataFrame([(code, d, n) for code, days in sold.items() for d, n in days.items()], "stock_code string, day int, sold long")
    found = {}
    for row in series.forecast_week(sales, 99).orderBy("day").collect():
        found.setdefault(row.stock_code, []).append(row.forecast)
    assert set(found) == {"new", "steady", "weekly"}
    for code, forecasts in found.items():
        assert forecasts == pytest.approx(plain_forecast(sold[code], 99))
    assert found["weekly"].index(max(found["weekly"])) == 1  # day 101 is the weekday with sales
    assert series.tested_forecast(sales.limit(0), None).count() == 0


def test_forecasts_beat_last_week_and_ignore_test_days(spark, sf):
    result = series.retail_demand_forecast(spark, sf)
    assert result.columns == ["stock_code", "day", "actual", "week_earlier", "forecast"]
    rows = result.collect()
    assert rows and len({r.day for r in rows}) == 7 and all(r.forecast >= 0 and math.isfinite(r.forecast) for r in rows)
    error = lambda name: sum((r[name] - r.actual) ** 2 for r in rows)
    assert error("forecast") < error("week_earlier")


def test_transfers_at_the_edges_of_the_window(spark):
    def flight(origin, dest, out, back, delay=0, cancelled=0, diverted=0, day=31):
        return (2025, 12, day, origin, dest, out, back, delay, cancelled, diverted)

    rows = [
        flight("A", "H", 2200, 2330),  # its window opens at 00:15 on the next day
        flight("A", "H", 2200, 2330, None),
        flight("A", "H", 2200, 2330, None, cancelled=1),
        flight("C", "H", 2200, 2400, 16),  # breaks what leaves before 01:01
        flight("H", "B", 15, 100, day=32), flight("H", "B", 2460, 100), flight("H", "B", 14, 2599),  # impossible
    ]
    after = lambda out, dest, **more: (2026, 1, 1, "H", dest, out, out + 100, 0, more.get("cancelled", 0), 0)
    rows += [after(14, "B"), after(15, "B"), after(15, "A"), after(100, "B"), after(330, "B"), after(331, "B"), after(200, "B", cancelled=1)]
    schema = "year int, month int, day_of_month int, origin string, dest string, crs_dep_time int, crs_arr_time int, arr_delay int, cancelled int, diverted int"
    (found,) = connections.missed_connections(spark.createDataFrame(rows, schema)).collect()
    # Two inbound flights from A meet departures at 00:15, 01:00 and 03:30; the one from C those at 01:00, 03:30 and 03:31.
    assert tuple(found) == ("H", 9, 4, 4 / 9)
