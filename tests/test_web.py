"""Visits, map pyramid, flight report, as-of prices and recommendations against SQL; sketches against exact figures."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import duck
from tidewater.operators.asof import as_of_join
from tidewater.plans import shop


def test_stored_quantiles_have_small_rank_errors(spark, sf001):
    con = duck(sf001)
    prices = {}
    for country, day, price in con.execute("""SELECT geoip.country_iso_code, CAST(order_date AS DATE), taxful_total_price FROM shop_orders
            WHERE geoip.country_iso_code IS NOT NULL AND taxful_total_price IS NOT NULL AND NOT isnan(taxful_total_price)""").fetchall():
        for key in ((country, day), (country, None)):
            prices.setdefault(key, []).append(price)
    rows = shop.shop_price_quantiles(spark, sf001).collect()
    assert {(r["country"], r["day"]): r["prices"] for r in rows} == {key: len(found) for key, found in prices.items()}
    for r in rows:
        found = prices[r["country"], r["day"]]
        for name, q in (("median", 0.5), ("p95", 0.95)):
            assert sum(p < r[name] for p in found) / len(found) <= q + 0.02 and sum(p <= r[name] for p in found) / len(found) >= q - 0.02


def test_as_of_join_carries_entries_over_days(spark):
    day = lambda d, h=0: dt.datetime(2024, 3, d, h)
    history = spark.createDataFrame([("a", day(1), (1,)), ("a", day(5, 6), (None,)), ("b", day(3), (3,))], "k string, since timestamp, e struct<v:int>")
    rows = [(1, "a", day(1)), (2, "a", day(5, 5)), (3, "a", day(5, 6)), (4, "a", day(9)), (5, "b", day(2, 23)), (6, None, day(9)), (7, "b", None), (8, "c", day(4))]
    got = as_of_join(spark.createDataFrame(rows, "id int, k string, t timestamp"), history, "k", "t", "since", "e").collect()
    held = {r["id"]: r["e"] and r["e"]["v"] for r in got}
    assert held == {1: 1, 2: 1, 3: None, 4: None, 5: None, 6: None, 7: None, 8: None}
    assert {r["id"] for r in got if r["e"] is not None} == {1, 2, 3, 4}
