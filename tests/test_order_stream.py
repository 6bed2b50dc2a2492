"""The order-message stream: stops and restarts, bad bytes, versions at any position, late envelopes."""

from __future__ import annotations

import datetime as dt
import json

from lakeworks.functions.messages import ENVELOPE_SCHEMA
from lakeworks.plans import order_stream, orders
from lakeworks.session import run_folder

START = dt.datetime(2026, 3, 2, 10, 59, tzinfo=dt.timezone.utc)


def envelope(number: int, line: str | None = "a", qty=1, product: int = 1, seconds: int = 0, body: bytes | None = None) -> tuple:
    """A made-up order message."""
    fields = {"SalesOrderID": 5, "ProductID": product, "rowguid": line, "OrderQty": qty, "UnitPriceDiscount": 0.5, "ModifiedDate": "2026-03-02T10:00:00"}
    return (number, str(number), START + dt.timedelta(seconds=seconds), None, None, json.dumps(fields).encode() if body is None else body)


def capture(spark, rows):
    return spark.createDataFrame([(*r[:5], bytearray(r[5])) for r in rows], ENVELOPE_SCHEMA)


def test_a_bad_byte_spoils_one_message_only(spark):
    good = envelope(2)[5]
    rows = [envelope(1, body=good.replace(b'"a"', b'"a\xff"')), envelope(2), envelope(3, body=b"\xc3"), envelope(4, body=b"")]
    found = {r.sequence_number: r for r in orders.decode_order_messages(capture(spark, rows)).collect()}
    assert {k: r.rowguid for k, r in found.items()} == {1: None, 2: "a", 3: None, 4: None}
    assert found[1].sales_order_id is None and "a�" in found[1].body_text


def test_lines_at_every_position(spark):
    details = spark.createDataFrame([(5, 1, "a", 9, 0.0, START), (5, 1, "b", 9, 0.0, START)], orders.ORDER_LINE_SCHEMA)
    # One line holds most messages; number 7 changes nothing and 8 is delivered twice.
    rows = [envelope(k, qty=k) for k in range(10, 300)] + [envelope(7, "b", qty=9), envelope(8, "c"), envelope(8, "c"), envelope(9, None)]
    history = order_stream.line_versions(details, capture(spark, rows).repartition(7)).persist()
    assert history.count() == 2 + 290 + 2
    mine = history.where("rowguid = 'a'").orderBy("version").collect()
    assert [r.version for r in mine] == list(range(1, 292))
    assert [r.from_sequence for r in mine] == [None, *range(10, 300)]
    assert [r.to_sequence for r in mine] == [*range(10, 300), None]
    assert [r.is_current for r in mine] == [False] * 290 + [True]
    for position, expected in ((0, {"a": 9, "b": 9}), (8, {"a": 9, "b": 9, "c": 1}), (42, {"a": 42, "b": 9, "c": 1}), (999, {"a": 299, "b": 9, "c": 1})):
        assert {r.rowguid: r.order_qty for r in order_stream.lines_as_of(history, position).collect()} == expected
    history.unpersist()


def test_lag_looks_at_all_envelopes_before(spark):
    # Number 1 is the latest of all, so every later number is late; equal times are in order.
    rows = [envelope(1, seconds=30), envelope(2, seconds=30), *(envelope(k, seconds=k % 7) for k in range(3, 400)), envelope(3, seconds=3), envelope(500, seconds=90)]
    found = {r.hour.minute + r.hour.hour: r for r in order_stream.capture_lag(capture(spark, rows).repartition(9)).collect()}
    assert (found[10].envelopes, found[10].out_of_order, found[10].max_delay_s, found[10].first_sequence_number) == (399, 397, 30.0, 1)
    assert abs(found[10].mean_delay_s - sum(30 - k % 7 for k in range(3, 400)) / 397) < 1e-9
    assert (found[11].envelopes, found[11].out_of_order, found[11].max_delay_s, found[11].mean_delay_s) == (1, 0, None, None)
    assert order_stream.capture_lag(capture(spark, [])).count() == 0


def test_every_fault_is_named(spark):
    sound = json.loads(envelope(1)[5])
    body = lambda **fields: json.dumps({k: v for k, v in (sound | fields).items() if v != "gone"}).encode()
    cases = {
        body(): [],
        body(more=[1]) + b" \n": [],
        body(UnitPriceDiscount=0): [],
        b"": ["body not_json"],
        b"[1]": ["body not_json"],
        b"7": ["body not_json"],
        body() + b"x": ["body not_json"],
        body() + b"," + body(): ["body not_json"],
        body()[:-5]: ["body not_json"],
        body(rowguid="?").replace(b"?", b"\xff"): ["body not_json"],
        body(OrderQty=1.0, rowguid=None): ["OrderQty type", "rowguid missing"],
        body(OrderQty=2**31, ProductID=2**63, SalesOrderID="5"): ["OrderQty type", "ProductID type", "SalesOrderID type"],
        body(ModifiedDate="2026-02-30T10:00:00", ProductID="gone"): ["ModifiedDate format", "ProductID missing"],
        body(ModifiedDate="05/03/2026 10:00", UnitPriceDiscount="0.5", rowguid=7): ["ModifiedDate format", "UnitPriceDiscount type", "rowguid type"],
        body(ModifiedDate=20260302): ["ModifiedDate type"],
    }
    rows = [envelope(k, body=b) for k, b in enumerate(cases)]
    good, faulty = order_stream.split_messages(capture(spark, rows + rows[:4]), f"{run_folder(spark, 't_split')}/checked")
    assert good.columns == [f.name for f in ENVELOPE_SCHEMA.fields]
    found = {r.sequence_number: sorted(f"{f.field} {f.fault}" for f in r.faults) for r in faulty.collect()} | {r.sequence_number: [] for r in good.collect()}
    assert found == {k: sorted(v) for k, v in enumerate(cases.values())}
