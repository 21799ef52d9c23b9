"""Small operators on rows built by the tests, including odd rows."""

from starloom.operators.firsts import first_per_key, latest_per_key
from starloom.operators.grow import grow_dimension
from starloom.operators.lookup import lookup
from starloom.operators.pairs import explode_pairs
from starloom.operators.upsert import upsert
from starloom.plans.tenants import select_topics


def test_upsert_source_wins(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, None, "z"), (4, "d", "w"), (5, "d", "w2")], "id int, k string, v string")
    source = spark.createDataFrame([("b", "Y", 1), ("b", "Y2", 2), (None, "Z", 1), ("e", "E", 1)], "k string, v string, t int")
    out = upsert(target.drop("id"), source, ["k"], order=["t"])
    got = sorted((r.k or "", r.v) for r in out.collect())
    assert got == [("", "Z"), ("a", "x"), ("b", "Y2"), ("d", "w"), ("d", "w2"), ("e", "E")]


def test_explode_pairs_padding(spark):
    df = spark.createDataFrame([(1, "a,b,c", "1,2"), (2, "x", None), (3, "", ""), (4, "p,", "5")], "id int, n string, a string")
    rows = sorted(tuple(r) for r in explode_pairs(df, "n", "a", "name", "amount").select("id", "pair_index", "name", "amount").collect())
    assert rows == [(1, 0, "a", "1"), (1, 1, "b", "2"), (1, 2, "c", None), (3, 0, "", ""), (4, 0, "p", "5"), (4, 1, "", None)]


def test_first_and_latest_nulls(spark):
    df = spark.createDataFrame(
        [("u", None, 1, "late"), ("u", 5, None, "b"), ("u", 5, 2, "a"), ("v", None, None, None)], "k string, ts long, seq int, attr string"
    )
    first = {r.k: r.attr for r in first_per_key(df, ["k"], ["ts", "seq"], ["attr"]).collect()}
    assert first == {"u": "a", "v": None}
    last = {r.k: r.attr for r in latest_per_key(df, ["k"], ["ts", "seq"], ["attr"]).collect()}
    assert last == {"u": "a", "v": None}


def test_grow_keeps_old_keys_and_null_members(spark):
    dim = spark.createDataFrame([(1, "t", "a"), (2, "t", None)], "id long, topic string, name string")
    cand = spark.createDataFrame([("t", "a"), ("t", None), ("t", "b"), ("u", None)], "topic string, name string")
    added = grow_dimension(dim, cand, ["topic", "name"], "id", null_safe=["name"]).collect()
    assert sorted((r.topic, r.name or "") for r in added) == [("t", "b"), ("u", "")]
    assert [r.name for r in added if r.topic == "u"] == [None]
    assert sorted(r.id for r in added) == [3, 4]
    plain = grow_dimension(dim, cand, ["topic", "name"], "id").collect()
    assert len(plain) == 3  # without NULL-safe matching the stored NULL member is not recognised


def test_lookup_never_multiplies(spark):
    facts = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    dim = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id long, k string")
    out = lookup(facts, dim, {"k": "k"}, "id").collect()
    assert len(out) == 4
    assert sorted((r.k or "", r.id) for r in out if r.k == "a") == [("a", 1), ("a", 1)]
    assert [r.id for r in out if r.k is None] == [None]


def test_select_topics(spark):
    df = spark.createDataFrame([("topic_game.com.a.b",), ("topic_game.com.a.b.test",), ("topic_game.com.a.contest",)], "topic string")
    assert [r.topic for r in select_topics(df, staging=True).collect()] == ["topic_game.com.a.b.test"]
    assert sorted(r.topic for r in select_topics(df, staging=False).collect()) == ["topic_game.com.a.b", "topic_game.com.a.contest"]
    assert [r.topic for r in select_topics(df, topics=["topic_game.com.a.b"]).collect()] == ["topic_game.com.a.b"]
