"""Dimension growth against the plain-Python rules: members, attributes and keys."""

import pytest
from pyspark.sql import functions as F

from starloom.config import LoadConfig
from starloom.plans import loads
from starloom.plans.dimensions import DIMENSIONS, DimContext, empty_dimension, grow_by_batch
from tests import brute


def _ids_dense(rows, id_col, start=1):
    ids = sorted(getattr(r, id_col) for r in rows)
    assert ids == list(range(start, start + len(ids)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_simple_dimensions(spark, request, folder):
    root = request.getfixturevalue(folder)
    ev = brute.events(root)
    cat = brute.catalog(root)
    ed = brute._ed

    def up(e, k):
        return e["user_property"].get(k)

    def plat(e):
        return 2 if (up(e, "platform") or "").upper() == "ANDROID" else 1

    def prof(e):
        return (cat.get(e["topic"]) or {}).get("profile")

    res = [e for e in ev if e["event_name"] in ("resource_sink", "resource_earn") and ed(e, "resource_name") is not None and ed(e, "resource_amount") is not None]
    items = set()
    for e in res:
        names, amounts = ed(e, "resource_name").split(","), ed(e, "resource_amount").split(",")
        for i in range(max(len(names), len(amounts))):
            n = names[i] if i < len(names) else None
            if ed(e, "resource_type") is not None and n is not None:
                items.add((e["topic"], ed(e, "resource_type"), n))
    lv = set()
    for e in ev:
        level = brute.lenient_int(ed(e, "level"))
        if level is not None:
            lv.add((e["topic"], level, brute.lenient_int(ed(e, "mode"))))
    cases = {
        "game_dimension": ("game_id", ["game_name", "platform_id"], {(up(e, "app_name"), plat(e)) for e in ev if up(e, "app_name") is not None}),
        "device_dimension": ("device_id", ["device_info", "platform"], {(up(e, "device_info"), up(e, "platform")) for e in ev if up(e, "device_info") is not None and up(e, "platform") is not None}),
        "game_version_dimension": ("version_id", ["topic", "game_name", "platform_id", "version_number"],
                                   {(e["topic"], up(e, "app_name"), plat(e), up(e, "app_version")) for e in ev if up(e, "app_name") is not None and up(e, "app_version") is not None}),
        "level_dimension": ("level_id", ["topic", "level_number", "mode"], lv),
        "ad_dimension": ("ad_id", ["ad_format", "ad_platform", "ad_network"],
                         {tuple(ed(e, k) for k in ("ad_format", "ad_platform", "ad_network")) for e in ev if e["event_name"] in ("ad_load", "ad_show") and all(ed(e, k) is not None for k in ("ad_format", "ad_platform", "ad_network"))}),
        "game_position_dimension": ("game_position_id", ["topic", "position"],
                                    {(e["topic"], ed(e, "position")) for e in ev if e["event_name"] in ("ad_load", "ad_show", "iap_show", "iap_click", "iap_purchase", "resource_sink", "resource_earn") and ed(e, "position") is not None}),
        "package_dimension": ("package_id", ["topic", "package_name"], {(e["topic"], ed(e, "pack_name")) for e in ev if e["event_name"] in ("iap_show", "iap_click", "iap_purchase")}),
        "show_type_dimension": ("show_type_id", ["topic", "show_type"], {(e["topic"], ed(e, "show_type")) for e in ev if e["event_name"] in ("iap_show", "iap_click", "iap_purchase") and ed(e, "show_type") is not None}),
        "item_type_dimension": ("item_type_id", ["topic", "item_type_name"], {(e["topic"], ed(e, "resource_type")) for e in res if ed(e, "resource_type") is not None}),
        "item_dimension": ("item_id", ["topic", "item_type_name", "item_name"], items),
        "movie_type_dimension": ("movie_type_id", ["topic", "movie_type_name"], {(e["topic"], ed(e, "type")) for e in ev if e["event_name"] == "movie_info" and prof(e) in ("app", "video") and ed(e, "type") is not None}),
        "api_type_dimension": ("api_type_id", ["topic", "api_type_name"], {(e["topic"], ed(e, "type")) for e in ev if e["event_name"] == "api_call" and prof(e) == "video" and ed(e, "type") is not None}),
        "movie_place_dimension": ("movie_place_id", ["topic", "movie_place"], {(e["topic"], ed(e, "place")) for e in ev if e["event_name"] == "init_movie" and prof(e) == "video" and ed(e, "place") is not None}),
        "email_dimension": ("email_id", ["email"], {(ed(e, "email"),) for e in ev if e["event_name"] == "feedback" and prof(e) == "video"}),
        "feedback_dimension": ("feedback_id", ["topic", "feedback"], {(e["topic"], ed(e, "feedback")) for e in ev if e["event_name"] == "feedback" and prof(e) == "video"}),
    }
    for name, (id_col, cols, want) in cases.items():
        rows = getattr(loads, name)(spark, root).collect()
        got = [tuple(getattr(r, c) for c in cols) for r in rows]
        assert len(got) == len(set(got)), name
        assert set(got) == want, name
        _ids_dense(rows, id_col)


def test_location_first_country(spark, odd):
    ev = brute.events(odd)
    firsts = {}
    for e in ev:
        up = e["user_property"]
        k = (up.get("country_code"), up.get("country_city"))
        if None in k:
            continue
        order = brute.sort_key_nulls_last([e["_ts"], e["sequence_id"]]) + ((up.get("country_name") is None, up.get("country_name") or ""),)
        if k not in firsts or order < firsts[k][0]:
            firsts[k] = (order, up.get("country_name"))
    got = {(r.country_code, r.city): r.country for r in loads.location_dimension(spark, odd).collect()}
    assert got == {k: v[1] for k, v in firsts.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_user_dimension(spark, request, folder):
    root = request.getfixturevalue(folder)
    cat = brute.catalog(root)
    known = brute.table(root, "known_users")
    known_keys = {(r["app_name"], r["user_uuid"]) for r in known}
    attrs = ["install_day", "device_info", "platform", "country_code", "country_city", "language"]
    ev = [e for e in brute.events(root) if (cat.get(e["topic"]) or {}).get("app_name") is not None]
    firsts = brute.first_seen(ev, lambda e: (cat[e["topic"]]["app_name"], e["user_property"]["user_id"]), attrs)
    want = {}
    for k, (_ts, vals) in firsts.items():
        if k in known_keys:
            continue
        want[k] = (vals[1], vals[2], vals[3], vals[4], vals[5], brute.registration(vals[0]))
    rows = loads.user_dimension(spark, root).collect()
    got = {(r.app_name, r.user_uuid): (r.device_info, r.platform, r.country_code, r.country_city, r.language, r.registration_date_id) for r in rows}
    assert got == want
    top = max(r["user_key"] for r in known)
    _ids_dense(rows, "user_key", top + 1)


def test_first_seen_user_attributes(spark, odd):
    attrs = ["install_day", "device_info", "platform", "country_code", "country_city", "language"]
    firsts = brute.first_seen(brute.events(odd), lambda e: (e["topic"], e["user_property"]["user_id"]), attrs)
    got = {(r.topic, r.user_id): (r.first_ts, [getattr(r, a) for a in attrs]) for r in loads.first_seen_user_attributes(spark, odd).collect()}
    assert got == {k: (v[0], v[1]) for k, v in firsts.items()}


def test_seeds(spark, sf001):
    cal = loads.calendar_dimension(spark, sf001)
    assert cal.count() == 6002 and cal.select("date_id").distinct().count() == 6002
    sentinel = cal.where("date_id = 19700101").first()
    assert sentinel.weekday is None and sentinel.year == 1970
    assert cal.where("date_id = 20250531").first().weekday == "Saturday"
    tod = {r.time_id: r.time_of_day for r in loads.time_of_day_dimension(spark, sf001).collect()}
    assert len(tod) == 86400
    assert [tod[h * 3600] for h in (4, 5, 12, 17, 21)] == ["Night", "Morning", "Afternoon", "Evening", "Night"]
    cur = loads.currency_dimension(spark, sf001).collect()
    codes = [r.currency_code for r in cur]
    assert codes == sorted(codes) and len(codes) == len(set(codes))
    assert set(codes) == {r["currency_code"].strip().upper() for r in brute.table(sf001, "currency_list")}
    et = loads.event_type_dimension(spark, sf001).orderBy("event_type_id").collect()
    assert [r.event_name for r in et] == brute.ROUTED and [r.event_type_id for r in et] == list(range(1, 24))
    assert [(r.platform_id, r.platform_name) for r in loads.platform_dimension(spark, sf001).orderBy("platform_id").collect()] == [(1, "ios"), (2, "android")]


def test_keys_do_not_depend_on_partitioning(spark):
    from starloom.operators.keys import with_surrogate_keys

    rows = [(f"k{i % 37}", i % 5 if i % 7 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b int").distinct()
    one = {(r.a, r.b): r.id for r in with_surrogate_keys(df.repartition(1), ["a", "b"], "id", base=10).collect()}
    many = {(r.a, r.b): r.id for r in with_surrogate_keys(df.repartition(13), ["a", "b"], "id", base=10).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(11, 11 + len(one)))


def test_members_of_daily_batches_are_found_once(spark):
    events = spark.createDataFrame(
        [("t", 1, "a"), ("t", 2, "a"), ("t", 2, "b"), ("t", None, "c"), ("t", 1, None)], "topic string, batch long, level string"
    ).withColumn("level", F.translate("level", "abc", "123")).withColumn("mode", F.lit(None).cast("string"))
    spec = DIMENSIONS["dim_level"]
    grown = grow_by_batch(spec, empty_dimension(spark, spec), events, DimContext(LoadConfig()), "batch")
    assert "min_by" not in grown._jdf.queryExecution().optimizedPlan().toString()
    # the member of no batch takes the first number and is not stored
    assert sorted((r.level_id, r.batch, r.level_number) for r in grown.collect()) == [(2, 1, 1), (3, 2, 2)]
