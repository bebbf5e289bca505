"""Day and hour boundaries are UTC and instants survive CSV, whatever the
session time zone."""

from __future__ import annotations

import contextlib

from slant.plans import incoming, ingest
from slant.sources.tables import read_table
from tests.compare import assert_same_rows, duck


@contextlib.contextmanager
def session_time_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_reports_use_utc_days_and_hours(spark, sf001):
    con = duck(sf001)
    with session_time_zone(spark, "America/Los_Angeles"):
        late = incoming.late_arrival_report(spark, sf001).collect()
        hours = incoming.incoming_arrivals_per_hour(spark, sf001).collect()
    assert_same_rows(late, con.execute(incoming.LATE_ARRIVAL_REPORT_SQL).fetchall())
    with session_time_zone(spark, "UTC"):
        # Compare instants in one zone: collected timestamps are rendered in
        # the session zone.
        hours_utc = incoming.incoming_arrivals_per_hour(spark, sf001).collect()
    assert_same_rows(hours_utc, con.execute(incoming.INCOMING_ARRIVALS_PER_HOUR_SQL).fetchall())
    assert len(hours) == len(hours_utc)


def test_csv_round_trip_keeps_instants_in_any_zone(spark, odd):
    with session_time_zone(spark, "Asia/Kolkata"):
        back = ingest.csv_ingest_roundtrip(spark, odd).select("article_id", "published_at")
        src = read_table(spark, odd, "news_articles").select("article_id", "published_at")
        assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
