"""Past states of the feed: corrections, withdrawn prices and late deliveries show from their own day on."""

import datetime as dt
import random

from tidecast.operators.history import daily_versions, latest_as_known, until_outdated

UTC = dt.timezone.utc


def known(spark, deliveries, days):
    """(as_of day, date, price, rate) of made-up deliveries (metric, day read, value, day loaded) in May 2020."""
    at = lambda day: dt.datetime(2020, 5, day, 12, tzinfo=UTC)
    readings = spark.createDataFrame([(1, m, at(d), v, at(loaded)) for m, d, v, loaded in deliveries],
                                     "asset_id long, metric string, ts timestamp, value double, loaded_at timestamp")
    versions = daily_versions(readings, ["hash-rate", "price"]).where("price IS NOT NULL")
    asked = spark.createDataFrame([(1, dt.date(2020, 5, d)) for d in days], "asset_id long, as_of date")
    rows = latest_as_known(versions, asked, "asset_id", ["price", "hash_rate"]).orderBy("as_of").collect()
    return [(r.as_of.day, r.date.day, r.price, r.hash_rate) for r in rows]


def test_a_correction_counts_from_the_day_it_was_loaded(spark):
    assert known(spark, [("price", 1, 10.0, 1), ("price", 1, 12.0, 3)], range(1, 5)) == [
        (1, 1, 10.0, None), (2, 1, 10.0, None), (3, 1, 12.0, None), (4, 1, 12.0, None)]


def test_a_withdrawn_price_takes_its_day_back(spark):
    rows = known(spark, [("price", 1, 10.0, 1), ("price", 2, 11.0, 2), ("price", 2, None, 4), ("price", 1, float("nan"), 6)],
                 range(1, 8))
    assert rows == [(1, 1, 10.0, None), (2, 2, 11.0, None), (3, 2, 11.0, None), (4, 1, 10.0, None), (5, 1, 10.0, None)]


def test_metrics_are_carried_from_priced_days_only(spark):
    rows = known(spark, [("hash-rate", 1, 5.0, 1), ("hash-rate", 2, 7.0, 2), ("price", 1, 10.0, 2), ("price", 3, 12.0, 3),
                         ("price", 2, 11.0, 5)], range(1, 6))
    assert rows == [(2, 1, 10.0, 5.0), (3, 3, 12.0, 5.0), (4, 3, 12.0, 5.0), (5, 3, 12.0, 7.0)]


def test_a_day_counts_only_until_later_ones_hold_as_much(spark):
    still = 1 << 17
    rows = [(1, dt.date(2020, 5, d), d, still, float(d), 5.0 if d == 2 else None) for d in range(1, 30)]
    versions = spark.createDataFrame(rows, "asset_id long, date date, known_from int, known_until int, price double, rate double")
    spans = {r.known_from: r.known_until for r in until_outdated(versions, "asset_id", ["price", "rate"]).collect()}
    assert spans == {d: d + 1 for d in range(1, 29)} | {2: still, 29: still}


def test_random_corrections_and_withdrawals(spark):
    draw = random.Random(4)  # made-up deliveries; a third of them withdraw the value
    loads = {(m, d, draw.randint(d, 28)): draw.choice([None, 1.0, 2.0]) for m in ("price", "hash-rate")
             for d in range(1, 15) for _ in range(3)}
    expected = []
    for day in range(1, 29):
        now = {(m, d): v for (m, d, loaded), v in sorted(loads.items(), key=lambda x: x[0][2]) if loaded <= day}
        priced = [d for d in range(1, 15) if now.get(("price", d)) is not None]
        if priced:
            rates = [now["hash-rate", d] for d in priced if now.get(("hash-rate", d)) is not None]
            expected.append((day, priced[-1], now["price", priced[-1]], rates[-1] if rates else None))
    assert known(spark, [(m, d, v, loaded) for (m, d, loaded), v in loads.items()], range(1, 29)) == expected
