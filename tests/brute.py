"""Brute-force versions of the load rules in plain Python, for comparison.

Records are read with pyarrow and parsed with the standard json module; every
rule is written out row by row, independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

FLOOR = 20241101
AS_OF = 20250531
SENTINEL = 19700101
ROUTED = [
    "iap_show", "iap_click", "iap_purchase", "ad_load", "ad_show", "level_play", "level_end",
    "level_second_chance", "resource_sink", "resource_earn", "session_start", "player_change",
    "screen_play", "screen_end", "behavior", "first_open", "movie_info", "api_call", "init_movie",
    "movie_click", "login", "purchase_fail_report", "feedback",
]
COMMON = ["iap_show", "iap_click", "iap_purchase", "resource_sink", "resource_earn", "ad_load", "ad_show", "session_start", "first_open"]
APP = COMMON + ["screen_play", "screen_end", "behavior", "movie_info"]
PROFILE = {
    "game": COMMON + ["level_play", "level_end", "level_second_chance", "player_change"],
    "app": APP,
    "video": APP + ["api_call", "init_movie", "movie_click", "login", "purchase_fail_report", "feedback"],
}


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _json_text(v) -> str:
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _as_str(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return _json_text(v)


def parse(value: bytes | None) -> dict:
    """Envelope fields of one record, following the permissive rules."""
    out = {"message": None, "sequence_id": None, "event_name": None, "event_data": None, "_ts": None,
           "user_property": None, "corrupt": False, "parseable": False}
    if value is None:
        return out
    text = value.decode("utf-8", errors="replace")
    out["message"] = text
    if text == "":
        return out
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        out["corrupt"] = True
        return out
    try:
        obj = json.loads(text)
    except ValueError:
        out["corrupt"] = True
        return out
    if not isinstance(obj, dict):
        out["corrupt"] = True
        return out
    out["parseable"] = True
    seq = obj.get("sequenceId")
    if seq is not None:
        if isinstance(seq, int) and not isinstance(seq, bool) and -(2**31) <= seq < 2**31:
            out["sequence_id"] = seq
        else:
            out["corrupt"] = True
    ts = obj.get("_ts")
    if ts is not None:
        if isinstance(ts, int) and not isinstance(ts, bool) and -(2**63) <= ts < 2**63:
            out["_ts"] = ts
        else:
            out["corrupt"] = True
    out["event_name"] = _as_str(obj.get("eventName"))
    for src, dst in (("eventData", "event_data"), ("userProperty", "user_property")):
        v = obj.get(src)
        if v is None:
            continue
        if isinstance(v, dict):
            out[dst] = {k: _as_str(x) for k, x in v.items()}
        else:
            out["corrupt"] = True
    return out


def records(folder: str) -> list[dict]:
    """Unique records (one per coordinate) with their parsed envelope."""
    seen = set()
    out = []
    for r in table(folder, "app_events"):
        key = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if key in seen:
            continue
        seen.add(key)
        p = parse(r["value"])
        p.update(r)
        out.append(p)
    return out


def is_staging(topic: str) -> bool:
    return "test" in topic.split(".")


def events(folder: str) -> list[dict]:
    """Identified events of production topics."""
    out = []
    for r in records(folder):
        up = r["user_property"]
        if is_staging(r["topic"]) or not r["parseable"] or up is None or up.get("user_id") is None:
            continue
        out.append(r)
    return out


_INT = re.compile(r"^\s*([+-]?)([0-9]*)(?:\.([0-9]*))?\s*$")


def lenient_int(v):
    if v is None:
        return None
    m = _INT.match(v)
    if not m or (m.group(2) == "" and not (m.group(3) or "")):
        return None
    n = int(m.group(1) + (m.group(2) or "0"))
    return n if -(2**31) <= n < 2**31 else None


def lenient_bool(v):
    if v is None:
        return None
    t = v.strip().lower()
    if t in ("t", "true", "y", "yes", "1"):
        return True
    if t in ("f", "false", "n", "no", "0"):
        return False
    return None


def date_id(ts):
    if ts is None:
        return SENTINEL
    d = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
    k = d.year * 10000 + d.month * 100 + d.day
    return k if FLOOR < k <= AS_OF else SENTINEL


def time_id(ts):
    if ts is None:
        return 0
    return (ts % 86_400_000) // 1000


def registration(day):
    if day is None or not re.fullmatch(r"[0-9]{8}", day):
        return SENTINEL
    try:
        d = dt.date(int(day[:4]), int(day[4:6]), int(day[6:]))
    except ValueError:
        return SENTINEL
    k = d.year * 10000 + d.month * 100 + d.day
    return k if FLOOR < k <= AS_OF else SENTINEL


def catalog(folder: str) -> dict[str, dict]:
    return {r["topic"]: r for r in table(folder, "app_catalog")}


def sort_key_nulls_last(values):
    return tuple((v is None, v if v is not None else 0) for v in values)


def first_seen(evts: list[dict], key_fn, attrs: list[str]) -> dict:
    """Per key, the user properties of the first event (time, sequence, then attributes; NULLs last)."""
    best = {}
    for e in evts:
        k = key_fn(e)
        up = e["user_property"]
        vals = [up.get(a) for a in attrs]
        order = sort_key_nulls_last([e["_ts"], e["sequence_id"]]) + tuple((v is None, v or "") for v in vals)
        if k not in best or order < best[k][0]:
            best[k] = (order, e["_ts"], vals)
    return {k: (v[1], v[2]) for k, v in best.items()}


def purchase_status(v):
    if v is None:
        return None
    if v.lower() == "success":
        return True
    if v.lower() == "error":
        return False
    return lenient_bool(v)


def groupby(rows, key_fn):
    out = defaultdict(list)
    for r in rows:
        out[key_fn(r)].append(r)
    return out


# ---------------------------------------------------------------- facts


def _ed(e, k):
    return (e["event_data"] or {}).get(k)


def _spine(e, with_time=True, with_seq=True):
    row = [e["topic"], e["user_property"].get("user_id"), e["user_property"].get("app_version"), date_id(e["_ts"])]
    if with_time:
        row.append(time_id(e["_ts"]))
    if with_seq:
        row.append(e["sequence_id"])
    return row


def _level(e):
    lv = lenient_int(_ed(e, "level"))
    return [lv, lenient_int(_ed(e, "mode")) if lv is not None else None]


def _price(v):
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if v is None:
        return None
    try:
        d = Decimal(v.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal("100000000") else None


def fact_rows(folder: str, fact: str) -> list[tuple]:
    """Rows of one fact as tuples in output column order, batch id left out."""
    cat = catalog(folder)
    codes = {r["currency_code"].strip().upper() for r in table(folder, "currency_list") if r["currency_code"] is not None}
    langs = {r["language_code"] for r in table(folder, "language_list")}
    out = []
    for e in events(folder):
        name = e["event_name"]
        prof = (cat.get(e["topic"]) or {}).get("profile")
        if fact == "ad_view" and name in ("ad_load", "ad_show"):
            parts = [_ed(e, k) for k in ("ad_format", "ad_platform", "ad_network")]
            if any(p is None for p in parts):
                parts = [None, None, None]
            out.append(tuple(_spine(e) + [name, *_level(e), _ed(e, "position"), *parts,
                                          lenient_int(_ed(e, "is_show")) == 1, lenient_int(_ed(e, "load_time")), lenient_int(_ed(e, "value"))]))
        elif fact == "iap" and name in ("iap_show", "iap_click", "iap_purchase"):
            status = purchase_status(_ed(e, "status")) if (prof == "video" and name == "iap_purchase") else None
            out.append(tuple(_spine(e) + [_ed(e, "position"), _ed(e, "show_type"), _ed(e, "pack_name"), status]))
        elif fact in ("purchase_action", "cancel_purchase") and name == "iap_purchase":
            st = purchase_status(_ed(e, "status"))
            if fact == "purchase_action" and prof == "video" and st is not True:
                continue
            if fact == "cancel_purchase" and (prof != "video" or st is not False):
                continue
            cc = _ed(e, "currencyCode")
            out.append(tuple(_spine(e) + [_ed(e, "pack_name"), _price(_ed(e, "price")), cc if cc in codes else None, _ed(e, "position")]))
        elif fact == "level_event" and prof == "game" and name in ("level_play", "level_end", "level_second_chance"):
            sc = name == "level_second_chance"
            out.append(tuple(_spine(e) + [name, *_level(e),
                                          None if sc else lenient_int(_ed(e, "durationPlay")),
                                          None if sc else lenient_int(_ed(e, "play_index")),
                                          None if sc else _ed(e, "result"),
                                          None if sc else lenient_int(_ed(e, "require_time")),
                                          _ed(e, "bonus_type") if sc else None,
                                          lenient_int(_ed(e, "bonus_amount")) if sc else None]))
        elif fact == "item_transaction" and name in ("resource_sink", "resource_earn"):
            names, amounts = _ed(e, "resource_name"), _ed(e, "resource_amount")
            if names is None or amounts is None:
                continue
            ns, ams = names.split(","), amounts.split(",")
            for i in range(max(len(ns), len(ams))):
                n = ns[i] if i < len(ns) else None
                a = ams[i] if i < len(ams) else None
                out.append(tuple(_spine(e) + [name, *_level(e), "sink" if name == "resource_sink" else "source",
                                              _ed(e, "resource_type"), n, lenient_int(a), _ed(e, "position")]))
        elif fact == "player_action" and prof == "game" and name == "player_change":
            out.append(tuple(_spine(e) + [*_level(e), _ed(e, "name")]))
        elif fact == "player_activity" and name in ("session_start", "first_open"):
            up = e["user_property"]
            out.append(tuple(_spine(e, False, False) + [1, lenient_int(up.get("active_day")), lenient_int(up.get("retention_day"))]))
        elif fact == "screen" and prof in ("app", "video") and name in ("screen_play", "screen_end"):
            out.append(tuple(_spine(e) + [name] + [lenient_int(_ed(e, k)) for k in ("screen_name", "id_item", "screen_session", "total_duration")]))
        elif fact == "user_behavior" and prof in ("app", "video") and name == "behavior":
            out.append(tuple(_spine(e) + [lenient_int(_ed(e, "screen_name")), _ed(e, "id_item")]))
        elif fact == "movie_info" and prof in ("app", "video") and name == "movie_info":
            lang = _ed(e, "language")
            out.append(tuple(_spine(e) + [_ed(e, "type"), lang if lang in langs else None]
                             + [lenient_int(_ed(e, k)) for k in ("movie_id", "movie_category", "ep_id", "time_watching")]))
        elif fact == "init_movie" and prof == "video" and name == "init_movie":
            out.append(tuple(_spine(e) + [name, _ed(e, "place"), _ed(e, "type"), lenient_int(_ed(e, "movie_id")),
                                          lenient_int(_ed(e, "ep_id")), lenient_bool(_ed(e, "status")), lenient_int(_ed(e, "duration"))]))
        elif fact == "movie_click" and prof == "video" and name == "movie_click":
            out.append(tuple(_spine(e) + [name, lenient_int(_ed(e, "film_id"))]))
        elif fact == "api_call" and prof == "video" and name == "api_call":
            out.append(tuple(_spine(e) + [name, _ed(e, "type"), lenient_int(_ed(e, "duration")), lenient_bool(_ed(e, "status")), _ed(e, "error")]))
        elif fact == "user_login" and prof == "video" and name == "login":
            out.append(tuple(_spine(e) + [_ed(e, "email"), lenient_int(_ed(e, "status")) == 1]))
        elif fact == "purchase_fail_report" and prof == "video" and name == "purchase_fail_report":
            out.append(tuple(_spine(e) + [_ed(e, "reason"), _ed(e, "other_reason")]))
        elif fact == "feedback" and prof == "video" and name == "feedback":
            out.append(tuple(_spine(e) + [_ed(e, "email"), _ed(e, "feedback")]))
    return out
