"""Envelope parsing, flattening and routing against the plain-Python rules."""

import pytest

from starloom.plans import loads
from tests import brute


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_envelopes(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = loads.parse_envelopes(spark, root).collect()
    raw = brute.table(root, "app_events")
    assert len(got) == len(raw)
    want = {}
    for r in raw:
        p = brute.parse(r["value"])
        want[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = p
    for g in got:
        p = want[(g.topic, g.kafka_partition, g.kafka_offset)]
        assert g.sequence_id == p["sequence_id"]
        assert g.event_name == p["event_name"]
        assert g._ts == p["_ts"]
        assert (g.user_property or None) == (p["user_property"] or None) or g.user_property == p["user_property"]
        assert (g.corrupt_text is not None) == p["corrupt"], g.message


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_flatten_keeps_identified_records_once(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = loads.flatten_events(spark, root)
    want = [r for r in brute.records(root) if r["parseable"] and (r["user_property"] or {}).get("user_id") is not None]
    assert got.count() == len(want)
    assert got.select("topic", "kafka_partition", "kafka_offset").distinct().count() == len(want)


def test_topic_routing(spark, sf001):
    rows = {r.topic: r for r in loads.topic_routing(spark, sf001).collect()}
    for topic, r in rows.items():
        assert r.env == ("stag" if "test" in topic.split(".") else "prod")
        rest = topic[len("topic_game.com."):].replace(".", "_")
        assert r.namespace == f"game_{rest}_schema" and r.raw_table == f"com_{rest}"
    assert sum(r.records for r in rows.values()) == len(brute.records(sf001))


def test_batch_census(spark, odd):
    got = {(r.topic, r.event_name): (r.records, r.anonymous) for r in loads.batch_census(spark, odd).collect()}
    want = {}
    for r in brute.records(odd):
        name = r["event_name"] if r["parseable"] else None
        k = (r["topic"], name)
        anon = (r["user_property"] or {}).get("user_id") is None
        n, a = want.get(k, (0, 0))
        want[k] = (n + 1, a + int(anon))
    assert got == want
