"""Scoring requests made from the transaction feed."""

from __future__ import annotations

import datetime as dt
from quarry.streaming import requests
from quarry.tables import read_table


def test_unusable_features_are_named(spark):
    """Made-up transactions, with numbers that are hard to write as text."""
    at, nan, inf = dt.datetime(2020, 5, 4), float("nan"), float("inf")
    rows = [(1, at, 0.1 + 0.2, 1.0), (2, at, 5e-324, 1.0), (3, at, -1.7976931348623157e308, 1.0), (4, at, nan, 1.0), (5, at, -inf, 1.0), (6, at, None, None),
            (7, at, 2.0, None), (8, None, 2.0, 1.0), (9, at, 123456789012345680.0, 1.0)]
    txns = spark.createDataFrame([(i, f"t{i}", t, amt, lat, 2.0, 3.0, 4.0, 1) for i, t, amt, lat in rows],
                                 "row_id LONG, trans_num STRING, trans_date_trans_time TIMESTAMP_NTZ, amt DOUBLE, lat DOUBLE, long DOUBLE, "
                                 "merch_lat DOUBLE, merch_long DOUBLE, is_fraud INT")
    got = {r.row_id: r for r in requests.with_feature_message(requests.scoring_requests(txns)).collect()}
    assert {i: r.unusable for i, r in got.items() if r.unusable} == {4: "amt", 5: "amt", 6: "amt", 7: "distance", 8: "day_of_week"}
    for i, _, amt, _ in rows:
        assert got[i].features is None if got[i].unusable else got[i].features[2] == amt
        assert (got[i].value is None) == (got[i].unusable is not None)


def test_topic_settings_are_passed_on(spark, monkeypatch):
    asked = {}

    class Writer:
        def format(self, name):
            asked["format"] = name
            return self

        def options(self, **options):
            asked.update(options)
            return self

        def option(self, name, value):
            return self.options(**{name: value})

        def start(self):
            return asked

    class Stream:
        writeStream = Writer()

        def select(self, *columns):
            asked["columns"] = len(columns)
            return self

        where = drop = dropDuplicates = lambda self, *a: self

    monkeypatch.setattr(requests, "scoring_requests", lambda txns: txns)
    settings = {"kafka.bootstrap.servers": "host:1", "topic": "checks", "kafka.security.protocol": "SSL"}
    assert requests.start_request_publishing(Stream(), "kafka", settings, "log") == {"format": "kafka", "columns": 2, "checkpointLocation": "log", **settings}
