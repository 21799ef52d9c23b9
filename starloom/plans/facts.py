"""Fact specs and the one builder that applies them.

A fact spec names the routed events, the profiles that have the table, the
names of its date and time columns and its payload columns.  `build_fact`
turns production events into fact rows carrying natural values; the
warehouse load (`starloom.plans.warehouse`) resolves those values to
surrogate keys before appending.

Every fact shares a spine: tenant topic, `user_uuid`, `app_version`, the
clamped UTC date key, the UTC second of the day, `sequence_id` and `batch_id`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.config import LoadConfig
from starloom.functions.columns import (
    flag_is_one,
    lenient_bool,
    lenient_int,
    price_decimal,
    purchase_status,
    spine_date_key,
    time_key,
    transaction_type,
)
from starloom.operators.lookup import bounded_broadcast
from starloom.operators.pairs import explode_pairs
from starloom.plans.tenants import with_tenant


def _ed(name: str) -> Column:
    return F.col("event_data")[name]


def _up(name: str) -> Column:
    return F.col("user_property")[name]


def level_columns() -> list[Column]:
    """Level and mode as lenient ints; both NULL when the level is."""
    level = lenient_int(F.col("level"))
    return [level.alias("level_number"), F.when(level.isNotNull(), lenient_int(F.col("mode"))).alias("mode")]


def ad_columns() -> list[Column]:
    """Ad format, platform and network as sent when all three are present, else all NULL."""
    parts = ["ad_format", "ad_platform", "ad_network"]
    complete = _ed(parts[0]).isNotNull() & _ed(parts[1]).isNotNull() & _ed(parts[2]).isNotNull()
    return [F.when(complete, _ed(p)).alias(p) for p in parts]


@dataclass(frozen=True)
class FactSpec:
    """One fact table.

    columns(): payload columns after the spine.  `kind` marks facts that need
    extra inputs (currency or language lists) or one row per listed item.
    """

    table: str
    events: list[str]
    date_col: str
    time_col: str | None
    columns: Callable[[], list[Column]]
    profiles: list[str] | None = None
    has_sequence: bool = True
    kind: str = "plain"
    needs_user_property: bool = False
    natural_keys: dict[str, list[str]] = field(default_factory=dict)


def _ad_view() -> list[Column]:
    return [
        F.col("event_name"),
        *level_columns(),
        _ed("position").alias("position"),
        *ad_columns(),
        flag_is_one(_ed("is_show")).alias("is_success"),
        lenient_int(_ed("load_time")).alias("load_time"),
        lenient_int(_ed("value")).alias("rewarded"),
    ]


def _iap() -> list[Column]:
    status = F.when((F.col("profile") == "video") & (F.col("event_name") == "iap_purchase"), purchase_status(_ed("status")))
    return [
        _ed("position").alias("position"),
        _ed("show_type").alias("show_type"),
        _ed("pack_name").alias("package_name"),
        status.alias("status"),
    ]


def _purchase() -> list[Column]:
    return [
        _ed("pack_name").alias("package_name"),
        price_decimal(_ed("price")).alias("price"),
        F.col("_currency_code").alias("currency_code"),
        _ed("position").alias("position"),
    ]


def _level_event() -> list[Column]:
    second = F.col("event_name") == "level_second_chance"
    return [
        F.col("event_name"),
        *level_columns(),
        F.when(~second, lenient_int(_ed("durationPlay"))).alias("play_time"),
        F.when(~second, lenient_int(_ed("play_index"))).alias("play_index"),
        F.when(~second, _ed("result")).alias("result"),
        F.when(~second, lenient_int(_ed("require_time"))).alias("require_time"),
        F.when(second, _ed("bonus_type")).alias("bonus_type"),
        F.when(second, lenient_int(_ed("bonus_amount"))).alias("bonus_amount"),
    ]


def _item_transaction() -> list[Column]:
    return [
        F.col("event_name"),
        *level_columns(),
        transaction_type("event_name").alias("transaction_type"),
        _ed("resource_type").alias("item_type_name"),
        F.col("item_name"),
        lenient_int(F.col("amount_text")).alias("quantity"),
        _ed("position").alias("position"),
    ]


def _player_action() -> list[Column]:
    return [*level_columns(), _ed("name").alias("action")]


def _player_activity() -> list[Column]:
    return [
        F.lit(1).alias("is_active"),
        lenient_int(_up("active_day")).alias("active_day"),
        lenient_int(_up("retention_day")).alias("retention_day"),
    ]


def _screen() -> list[Column]:
    return [
        F.col("event_name"),
        *[lenient_int(_ed(c)).alias(c) for c in ["screen_name", "id_item", "screen_session", "total_duration"]],
    ]


def _behavior() -> list[Column]:
    return [lenient_int(_ed("screen_name")).alias("screen_name"), _ed("id_item").alias("id_item")]


def _movie_info() -> list[Column]:
    return [
        _ed("type").alias("movie_type_name"),
        F.col("_language_code").alias("language_code"),
        *[lenient_int(_ed(c)).alias(c) for c in ["movie_id", "movie_category", "ep_id", "time_watching"]],
    ]


def _init_movie() -> list[Column]:
    return [
        F.col("event_name"),
        _ed("place").alias("movie_place"),
        _ed("type").alias("movie_type"),
        lenient_int(_ed("movie_id")).alias("movie_id"),
        lenient_int(_ed("ep_id")).alias("movie_ep_id"),
        lenient_bool(_ed("status")).alias("movie_status"),
        lenient_int(_ed("duration")).alias("movie_duration"),
    ]


def _movie_click() -> list[Column]:
    return [F.col("event_name"), lenient_int(_ed("film_id")).alias("movie_id")]


def _api_call() -> list[Column]:
    return [
        F.col("event_name"),
        _ed("type").alias("api_type_name"),
        lenient_int(_ed("duration")).alias("api_call_duration"),
        lenient_bool(_ed("status")).alias("api_call_status"),
        _ed("error").alias("api_error_message"),
    ]


def _login() -> list[Column]:
    return [_ed("email").alias("mail"), flag_is_one(_ed("status")).alias("status")]


def _purchase_fail() -> list[Column]:
    return [_ed("reason").alias("reason"), _ed("other_reason").alias("other_reason")]


def _feedback() -> list[Column]:
    return [_ed("email").alias("email"), _ed("feedback").alias("feedback")]


FACTS: dict[str, FactSpec] = {
    s.table: s
    for s in [
        FactSpec("fact_ad_view", ["ad_load", "ad_show"], "view_date_id", "view_time_id", _ad_view,
                 natural_keys={"level": ["level_number"], "ad": ["ad_format"], "position": ["position"], "version": ["app_version"]}),
        FactSpec("fact_iap", ["iap_show", "iap_click", "iap_purchase"], "iap_date_id", "iap_time_id", _iap, kind="profiled",
                 natural_keys={"position": ["position"], "package": ["package_name"], "show_type": ["show_type"], "version": ["app_version"]}),
        FactSpec("fact_purchase_action", ["iap_purchase"], "purchase_date_id", "purchase_time_id", _purchase, kind="purchase",
                 natural_keys={"package": ["package_name"], "currency": ["currency_code"], "position": ["position"], "version": ["app_version"]}),
        FactSpec("fact_cancel_purchase_action", ["iap_purchase"], "purchase_date_id", "purchase_time_id", _purchase,
                 profiles=["video"], kind="cancel"),
        FactSpec("fact_level_event", ["level_play", "level_end", "level_second_chance"], "event_date_id", "event_time_id",
                 _level_event, profiles=["game"]),
        FactSpec("fact_item_transaction", ["resource_sink", "resource_earn"], "transaction_date_id", "time_id",
                 _item_transaction, kind="items",
                 natural_keys={"level": ["level_number"], "item": ["item_name", "item_type_name"], "position": ["position"], "version": ["app_version"]}),
        FactSpec("fact_player_action", ["player_change"], "action_date_id", "action_time_id", _player_action, profiles=["game"]),
        FactSpec("fact_player_activity", ["session_start", "first_open"], "activity_date_id", None, _player_activity,
                 has_sequence=False, needs_user_property=True),
        FactSpec("fact_screen", ["screen_play", "screen_end"], "date_id", "time_id", _screen, profiles=["app", "video"]),
        FactSpec("fact_user_behavior", ["behavior"], "behavior_date_id", "behavior_time_id", _behavior, profiles=["app", "video"]),
        FactSpec("fact_movie_info", ["movie_info"], "movie_date_id", "movie_time_id", _movie_info, profiles=["app", "video"],
                 kind="language"),
        FactSpec("fact_init_movie", ["init_movie"], "date_id", "time_id", _init_movie, profiles=["video"]),
        FactSpec("fact_movie_click", ["movie_click"], "date_id", "time_id", _movie_click, profiles=["video"]),
        FactSpec("fact_api_call", ["api_call"], "date_id", "time_id", _api_call, profiles=["video"]),
        FactSpec("fact_user_login", ["login"], "date_id", "time_id", _login, profiles=["video"]),
        FactSpec("fact_purchase_fail_report", ["purchase_fail_report"], "date_id", "time_id", _purchase_fail, profiles=["video"]),
        FactSpec("fact_feedback", ["feedback"], "date_id", "time_id", _feedback, profiles=["video"]),
    ]
}


@dataclass
class FactInputs:
    """Reference inputs some facts need: the app catalog and the currency and language lists."""

    catalog: DataFrame | None = None
    currency_codes: DataFrame | None = None
    language_codes: DataFrame | None = None


def currency_codes(currency_list: DataFrame) -> DataFrame:
    """Codes of the currency dimension: the list's codes trimmed and upper-cased."""
    return (
        currency_list.where(F.col("currency_code").isNotNull())
        .select(F.upper(F.trim(F.col("currency_code"))).alias("code"))
        .distinct()
    )


def language_codes(language_list: DataFrame) -> DataFrame:
    return language_list.where(F.col("language_code").isNotNull()).select(F.col("language_code").alias("code")).distinct()


def match_code(df: DataFrame, value: Column, codes: DataFrame, out: str) -> DataFrame:
    """Add `out`: the value when it equals a listed code exactly, else NULL."""
    side = bounded_broadcast(codes.select(F.col("code").alias(out)))
    return df.join(side, value == side[out], "left")


def spine(spec: FactSpec, cfg: LoadConfig, batch_id: int | Column) -> list[Column]:
    cols = [
        F.col("topic"),
        F.col("user_id").alias("user_uuid"),
        F.col("app_version"),
        spine_date_key("_ts", cfg.floor_date_id, cfg.as_of_date_id).alias(spec.date_col),
    ]
    if spec.time_col:
        cols.append(time_key("_ts").alias(spec.time_col))
    if spec.has_sequence:
        cols.append(F.col("sequence_id"))
    cols.append((batch_id if isinstance(batch_id, Column) else F.lit(batch_id)).cast("long").alias("batch_id"))
    return cols


def purchased() -> Column:
    """Whether an event is a completed purchase: any purchase event, for video apps only a successful one."""
    completed = (F.col("profile") != "video") | F.col("profile").isNull() | purchase_status(_ed("status"))
    return (F.col("event_name") == "iap_purchase") & completed


def build_fact(
    events: DataFrame,
    table: str | FactSpec,
    cfg: LoadConfig,
    inputs: FactInputs | None = None,
    batch_id: int | Column = 0,
    carry: list[str] | None = None,
) -> DataFrame:
    """Fact rows of one table from production events, with natural values.

    events: production events as from `production_events`; facts that read
    user properties need the `user_property` column too.
    carry: further event columns kept after the fact columns, such as the
    app name and platform that key resolution needs.
    """
    spec = table if isinstance(table, FactSpec) else FACTS[table]
    inputs = inputs or FactInputs()
    df = events.where(F.col("event_name").isin(*spec.events))
    needs_profile = spec.profiles is not None or spec.kind in ("profiled", "purchase", "cancel")
    if needs_profile:
        if inputs.catalog is None:
            raise ValueError(f"{spec.table} needs the app catalog")
        df = with_tenant(df, inputs.catalog)
        if spec.profiles is not None:
            df = df.where(F.col("profile").isin(*spec.profiles))
    if spec.kind in ("purchase", "cancel"):
        df = df.where(purchased() if spec.kind == "purchase" else purchase_status(_ed("status")) == F.lit(False))
        if inputs.currency_codes is None:
            raise ValueError(f"{spec.table} needs the currency list")
        df = match_code(df, _ed("currencyCode"), inputs.currency_codes, "_currency_code")
    if spec.kind == "language":
        if inputs.language_codes is None:
            raise ValueError(f"{spec.table} needs the language list")
        df = match_code(df, _ed("language"), inputs.language_codes, "_language_code")
    if spec.kind == "items":
        df = explode_pairs(
            df.withColumn("_names", _ed("resource_name")).withColumn("_amounts", _ed("resource_amount")),
            "_names", "_amounts", "item_name", "amount_text",
        )
    return df.select(*spine(spec, cfg, batch_id), *spec.columns(), *[F.col(c) for c in (carry or [])])
