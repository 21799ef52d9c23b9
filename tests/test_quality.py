"""Rejects, constraint checks, text repair, latest profiles, upserts, typed payloads,
schema evolution and user-declared facts."""

import json
from collections import Counter

import pytest
from starloom.plans import custom_facts, loads
from starloom.sources import records as rec
from tests import brute


def _real(d):
    import datetime as dt

    s = str(d)
    if len(s) != 8:
        return False
    try:
        dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
        return True
    except ValueError:
        return False


def test_typed_payloads(spark, odd):
    rows = {(r.topic, r.kafka_partition, r.kafka_offset): r for r in loads.typed_payloads(spark, odd).collect()}
    want = {}
    for r in brute.records(odd):
        if r["parseable"] and r["event_name"] in loads.TYPED_EVENTS:
            want[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = r
    assert rows.keys() == want.keys()
    for k, r in want.items():
        g = rows[k]
        name = r["event_name"]
        if name == "ad_show":
            assert g.is_show == brute.lenient_int(brute._ed(r, "is_show")) and g.load_time is None
        if name == "level_end":
            assert g.level == brute.lenient_int(brute._ed(r, "level")) and g.play_time == brute.lenient_int(brute._ed(r, "play_time"))
        if name == "iap_purchase":
            assert g.price == brute.lenient_int(brute._ed(r, "price"))


def test_custom_fact(spark, odd):
    rows = custom_facts.custom_fact_load(spark, odd).collect()
    want = [e for e in brute.events(odd) if e["event_name"] == "crash"]
    assert len(rows) == len(want)
    assert Counter(r.crash_reason for r in rows) == Counter(brute._ed(e, "reason") for e in want)
