"""Returns traced to purchases, saved customer profiles, and sessions, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from lakeworks.plans import customers, sessions
from lakeworks.session import run_folder
from lakeworks.sources import catalog


def lines(spark, rows):
    """Rows of (invoice, article, quantity, minute, customer), each at a price of 2."""
    at = lambda minute: None if minute is None else dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    schema = "invoice_no long, stock_code string, quantity int, invoice_ts timestamp, customer_id long, unit_price double"
    return spark.createDataFrame([(n, code, q, at(minute), c, 2.0) for n, code, q, minute, c in rows], schema)


def test_latest_purchase_up_to_the_return(spark):
    bought = [(1, "A", 3, 10, 7), (2, "A", 1, 20, 7), (3, "A", 1, 20, 7), (4, "A", 5, 40, 7), (5, "B", 1, 5, 7), (6, "A", 1, 12, 8), (7, "C", 1, None, 7), (8, "C", 1, 1, None)]
    # Of the same minute, by another customer, before any purchase, without a time, without a customer, and twice the same.
    back = [(10, "A", -1, 20, 7), (11, "A", -2, 39, 7), (12, "A", -1, 9, 7), (13, "B", -1, 99, 8), (14, "A", -1, None, 7), (15, "C", -1, 50, None), (16, "B", -1, 6, 7), (16, "B", -1, 6, 7)]
    many = [(100 + k, "H", 1 if k % 2 else -1, k, 9) for k in range(400)]
    found = customers.trace_returns(lines(spark, [*bought, *back, *many])).collect()
    small = sorted((r.invoice_no, r.purchase_invoice_no, r.refund_amount) for r in found if r.stock_code != "H")
    assert small == [(10, 3, 2.0), (11, 3, 4.0), (12, None, 2.0), (13, None, 2.0), (14, None, 2.0), (15, None, 2.0), (16, 5, 2.0), (16, 5, 2.0)]
    hot = {r.invoice_no: r.purchase_invoice_no for r in found if r.stock_code == "H"}
    assert hot == {100 + k: 99 + k if k else None for k in range(0, 400, 2)}


def test_profile_and_saved_tables(spark):
    rows = [(1, "A", 3, 0, 7), (1, "B", 1, 0, 7), (2, "A", -1, 1500, 7), (3, "A", 1, None, 8), (4, "A", 1, 5000, None)]
    frame = lines(spark, rows)
    for again in range(2):
        cached = catalog.cache_as(spark, frame.limit(5 - again), "t_shared")
        assert spark.catalog.isCached("t_shared") and cached.count() == 5 - again
    catalog.release_cache(spark, "t_shared")
    assert not spark.catalog.isCached("t_shared")

    profile = customers.customer_profile(frame)
    found = {r.customer_id: (r.invoices, r.recency_days, r.bought_amount, r.returned_amount) for r in profile.collect()}
    assert found == {7: (2, 2, 8.0, 2.0), 8: (1, None, 2.0, 0.0)}
    home = run_folder(spark, "t_mart")
    name = f"{catalog.create_database(spark, 't_mart', location=f'{home}/managed')}.profile"
    for _ in range(2):
        catalog.save_table(profile, name, mode="overwrite")
    assert spark.table(name).count() == 2
    catalog.save_table(profile, f"{name}_shared", path=f"{home}/shared")
    spark.sql(f"DROP TABLE {name}_shared")
    assert catalog.query_path(spark, "parquet", f"{home}/shared", where="customer_id = 7").count() == 1
    spark.sql(f"DROP TABLE {name}")
    catalog.drop_database(spark, "t_mart")


def test_sessions_across_slots(spark):
    minute, gap = 60_000, sessions.GAP_MS
    busy = [("u", "hot", k * 20 * minute, ("walk", "sit", None)[k % 3]) for k in range(300)]
    cuts = [("u", "a", t, "sit") for t in (0, gap, 2 * gap + 1, 2 * gap + 2)] + [("u", None, -5, None), ("v", "a", 3, "b"), ("v", "a", 3, "a")]
    readings = spark.createDataFrame([*busy, *cuts], "user_name string, device string, arrival_time long, gt string").repartition(5)
    found = sorted(((r.user_name, r.device or "", round(r.session_start.timestamp(), 3), r.readings, r.duration_s, r.main_gt) for r in sessions.sessions(readings).collect()))
    assert found == [
        ("u", "", -0.005, 1, 0.0, None),
        ("u", "a", 0.0, 2, 1800.0, "sit"),
        ("u", "a", 3600.001, 2, 0.001, "sit"),
        ("u", "hot", 0.0, 300, 299 * 1200.0, "sit"),
        ("v", "a", 0.003, 2, 0.0, "a"),
    ]
