"""Streams whose topics drain at different speeds: no record is too late, and the arrival order does not matter."""

import datetime as dt
import json

import pytest

from starloom.sources import records as rec

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def record(topic, offset, minute, sequence):
    """A made-up broker record of one user, sent at a minute after START."""
    at = START + dt.timedelta(minutes=minute)
    value = {"sequenceId": sequence, "eventName": "session_start", "_ts": int(START.timestamp() * 1000) + sequence * 60_000, "userProperty": {"user_id": "u"}}
    return (topic, 0, offset, None, bytearray(json.dumps(value).encode()), at)


@pytest.fixture
def landed(spark, tmp_path):
    """Four files: one topic runs two days ahead of the other; one record landed twice, one was sent again by the client."""
    fast, slow = "topic_game.com.a.fast", "topic_game.com.a.slow"
    files = [
        [record(fast, 0, 2880, 0), record(fast, 1, 2881, 1)],
        [record(slow, 1, 5, 7), record(fast, 0, 2880, 0)],
        [record(slow, 0, 1, 7), record(slow, 2, 200, 200)],
        [record(slow, 3, 30, 30), record(fast, 2, 2900, 90)],
    ]
    for rows in files:
        spark.createDataFrame(rows, rec.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
    return f"{tmp_path}/landed"


def test_text_that_is_not_one_object_is_flagged(spark):
    good = b'{"eventName":"a","userProperty":{"user_id":"u"}}'
    values = [b"{'eventName':'a'}", b"  ", good + b" x", good + good, good + b"," + good, good + b"}", good + b" \n", good]
    rows = [("t", 0, i, None, bytearray(v), START) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, rec.RECORD_SCHEMA)
    found = {r.kafka_offset: (r.corrupt_text, r.event_name) for r in rec.parse_envelopes(records).collect()}
    assert [i for i, (text, _) in found.items() if text is None] == [6, 7]
    assert all(text in (None, values[i].decode()) for i, (text, _) in found.items())
    assert found[2][1] == "a"  # fields that did parse are kept
    assert sorted(r.kafka_offset for r in rec.production_events(records).collect()) == [6, 7]
