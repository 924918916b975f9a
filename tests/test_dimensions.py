"""The profiles' dimensions on hand-built plays: a listener who changes surname and level, an
old event that lands last, and two plays in one millisecond."""

from __future__ import annotations

import datetime as dt

from cadenza.plans import dimensions as d

LOG = ("log_file string, artist string, auth string, firstName string, gender string, "
       "itemInSession int, lastName string, length double, level string, location string, "
       "method string, page string, registration double, sessionId int, song string, "
       "status int, ts bigint, userAgent string, userId string")
DAY1, DAY2, DAY3 = "log_data/d1.json", "log_data/d2.json", "log_data/d3.json"


def event(log_file, item, ts, last="Lee", level="free", page="NextSong", user="7"):
    # A made-up listening event for the test.
    return (log_file, "Band", "Logged In", "Ann", "F", item, last, 200.0, level, "Town, RG",
            "PUT", page, 1.0, 5, "Hit", 200, ts, "ua", user)


def frames(spark):
    events = spark.createDataFrame([
        event(DAY1, 0, 1000, last="Lee", level="free"),
        event(DAY2, 1, 3000, last="Lee-Smith", level="paid"),
        event(DAY3, 2, 2000, last="Lee", level="free"),        # older event, lands last
        event(DAY2, 3, 3000, last="Lee-Smith", level="paid"),  # same millisecond as item 1
        event(DAY2, 4, 500, page="Home", level="gone"),        # not a play
        event(DAY1, 5, 100, user=""),                          # logged-out play
    ], LOG)
    arrivals = spark.createDataFrame([
        (1, DAY1, dt.datetime(2026, 1, 1)), (2, DAY2, dt.datetime(2026, 1, 2)),
        (3, DAY3, dt.datetime(2026, 1, 3)), (4, DAY1, dt.datetime(2026, 1, 4))],
        "arrival_id bigint, log_file string, arrived_at timestamp")
    return events, arrivals


def test_user_variants(spark):
    events, arrivals = frames(spark)
    upserted = [tuple(r) for r in d.build_users_upserted(events, arrivals).collect()]
    assert upserted == [(7, "Ann", "Lee", "F", "free")]        # first name kept, last level
    latest = [tuple(r) for r in d.build_users_latest(events, arrivals).collect()]
    assert latest == [(7, "Ann", "Lee-Smith", "F", "paid")]    # greatest ts wins
    distinct = sorted((tuple(r) for r in d.build_users_distinct(events).collect()), key=repr)
    assert distinct == sorted([(7, "Ann", "Lee", "F", "free"), (7, "Ann", "Lee-Smith", "F", "paid"),
                               (None, "Ann", "Lee", "F", "free")], key=repr)


def test_time_variants(spark):
    events, _ = frames(spark)
    assert d.build_time_unique(events).count() == 4     # 3000 ms twice gives one row
    assert d.build_time_per_play(events).count() == 5   # one row per play
    thursday = d.build_time_unique(events).where("start_time = '1970-01-01 00:00:01'").first()
    assert (thursday["weekday"], thursday["year"], thursday["week"]) == (3, 1970, 1)
