"""Load jobs over a folder of tables: parsing, routing, dimensions, facts, seeds.

Each job takes a Spark session and the folder holding the tables
(`app_events`, `app_catalog`, `currency_list`, `language_list`,
`known_users`, one Parquet file each) and returns a DataFrame.  The trusted
date window comes from the session (`LoadConfig.from_session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import LoadConfig
from starloom.functions.columns import lenient_int
from starloom.plans import dimensions as dims
from starloom.plans import facts as fx
from starloom.plans import seeds
from starloom.plans.tenants import topic_routing as _topic_routing
from starloom.sources import records as rec


def _records(spark: SparkSession, root: str) -> DataFrame:
    return rec.read_table(spark, root, "app_events")


def _events(spark: SparkSession, root: str, with_user_property: bool = False) -> DataFrame:
    extra = ["user_property"] if with_user_property else None
    return rec.production_events(_records(spark, root), extra=extra)


# ---------------------------------------------------------------- parsing


def parse_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Every broker record decoded and parsed into the five envelope fields."""
    return rec.parse_envelopes(_records(spark, root))


def flatten_events(spark: SparkSession, root: str) -> DataFrame:
    """Identified events of all topics with user properties as columns."""
    return rec.flatten_events(_records(spark, root))


def topic_routing(spark: SparkSession, root: str) -> DataFrame:
    """Environment, namespace and raw table of every topic seen."""
    return _topic_routing(_records(spark, root))


def batch_census(spark: SparkSession, root: str) -> DataFrame:
    """Records and anonymous records per topic and event name of one batch."""
    parsed = rec.with_envelope(_records(spark, root)).select(
        *rec.RECORD_KEY,
        F.col("event_name"),
        F.col("user_property")["user_id"].isNull().alias("_anon"),
    )
    return (
        rec.unique_records(parsed)
        .groupBy("topic", "event_name")
        .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("_anon"), 1)).alias("anonymous"))
    )


# Declared typed payloads: field name -> (type, event names declaring it).
_DECLARED: list[tuple[str, str, list[str]]] = [
    ("position", "string", ["iap_show", "iap_click", "iap_purchase", "ad_load", "ad_show", "resource_sink", "resource_earn"]),
    ("show_type", "string", ["iap_show", "iap_click", "iap_purchase"]),
    ("pack_name", "string", ["iap_show", "iap_click", "iap_purchase"]),
    ("price", "int", ["iap_purchase"]),
    ("currency", "int", ["iap_purchase"]),
    ("ad_format", "string", ["ad_load", "ad_show"]),
    ("ad_platform", "string", ["ad_load", "ad_show"]),
    ("ad_network", "string", ["ad_load", "ad_show"]),
    ("is_load", "int", ["ad_load"]),
    ("load_time", "int", ["ad_load"]),
    ("is_show", "int", ["ad_show"]),
    ("value", "int", ["ad_show"]),
    ("level", "int", ["level_play", "level_end"]),
    ("require_time", "int", ["level_play", "level_end"]),
    ("play_type", "string", ["level_play"]),
    ("play_index", "int", ["level_play", "level_end"]),
    ("mode", "string", ["level_play", "level_end"]),
    ("play_time", "int", ["level_end"]),
    ("result", "string", ["level_end"]),
    ("bonus_type", "string", ["level_second_chance"]),
    ("bonus_amount", "int", ["level_second_chance"]),
    ("resource_type", "string", ["resource_sink", "resource_earn"]),
    ("resource_name", "string", ["resource_sink", "resource_earn"]),
    ("resource_amount", "string", ["resource_sink", "resource_earn"]),
    ("reason", "string", ["resource_sink", "resource_earn"]),
    ("change", "string", ["player_change"]),
    ("new_id", "string", ["player_change"]),
]
TYPED_EVENTS = sorted({n for _, _, names in _DECLARED for n in names})


def typed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Declared payload fields of eleven event names as typed columns."""
    parsed = rec.with_envelope(_records(spark, root)).where(
        F.col("parseable") & F.col("event_name").isin(*TYPED_EVENTS)
    )
    cols = []
    for name, kind, names in _DECLARED:
        raw = F.col("event_data")[name]
        value = lenient_int(raw) if kind == "int" else raw
        cols.append(F.when(F.col("event_name").isin(*names), value).alias(name))
    return rec.unique_records(parsed.select(*rec.RECORD_KEY, "event_name", *cols))


# ---------------------------------------------------------------- dimensions


def _ctx(spark: SparkSession, root: str) -> dims.DimContext:
    return dims.DimContext(LoadConfig.from_session(spark), rec.read_table(spark, root, "app_catalog"))


def _dimension(spark: SparkSession, root: str, table: str) -> DataFrame:
    spec = dims.DIMENSIONS[table]
    return dims.dimension_from_events(spark, table, _events(spark, root), _ctx(spark, root)).select(*spec.columns)


def game_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Shared games: one member per app name and platform id."""
    return _dimension(spark, root, "dim_game")


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Shared locations: one member per country code and city, with the first-seen country name."""
    return _dimension(spark, root, "dim_location")


def device_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Shared devices: one member per device model and platform as sent."""
    return _dimension(spark, root, "dim_device")


def game_version_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, one member per game (app on a platform) and app version."""
    return _dimension(spark, root, "dim_game_version")


def level_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, one member per numeric level and mode."""
    return _dimension(spark, root, "dim_level")


def ad_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Shared ads: one member per complete format, platform and network."""
    return _dimension(spark, root, "dim_ad")


def game_position_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, positions of ad, offer and resource events."""
    return _dimension(spark, root, "dim_game_position")


def package_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, offer pack names, a missing name being one NULL member."""
    return _dimension(spark, root, "dim_package")


def show_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, offer display types."""
    return _dimension(spark, root, "dim_show_type")


def item_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, resource types of resource events that carry item lists."""
    return _dimension(spark, root, "dim_item_type")


def item_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, every listed item name per item type."""
    return _dimension(spark, root, "dim_item")


def movie_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per app or video tenant, movie types of movie-info events."""
    return _dimension(spark, root, "dim_movie_type")


def api_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per video tenant, API call types."""
    return _dimension(spark, root, "dim_api_type")


def movie_place_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per video tenant, places where movies start."""
    return _dimension(spark, root, "dim_movie_place")


def email_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Shared e-mail addresses from feedback, a missing address being one NULL member."""
    return _dimension(spark, root, "dim_email")


def feedback_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Per video tenant, distinct full feedback texts, a missing text being one NULL member."""
    return _dimension(spark, root, "dim_feedback")


def user_dimension(spark: SparkSession, root: str) -> DataFrame:
    """New users per app, with first-seen attributes, keyed after the stored users."""
    spec = dims.DIMENSIONS["dim_user"]
    stored = rec.read_table(spark, root, "known_users").select(*spec.columns)
    return dims.grow(spec, stored, _events(spark, root), _ctx(spark, root)).select(*spec.columns)


def first_seen_user_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and user, the user properties of the user's first event."""
    events = _events(spark, root)
    first = dims.first_seen_users(events, ["topic", "user_id"])
    return first.select(
        "topic", "user_id", F.col("_ts").alias("first_ts"), *dims.USER_ATTRS
    )


# ---------------------------------------------------------------- facts


def _fact(spark: SparkSession, root: str, table: str) -> DataFrame:
    spec = fx.FACTS[table]
    inputs = fx.FactInputs(
        catalog=rec.read_table(spark, root, "app_catalog"),
        currency_codes=fx.currency_codes(rec.read_table(spark, root, "currency_list")),
        language_codes=fx.language_codes(rec.read_table(spark, root, "language_list")),
    )
    events = _events(spark, root, with_user_property=spec.needs_user_property)
    return fx.build_fact(events, table, LoadConfig.from_session(spark), inputs)


def ad_view_facts(spark: SparkSession, root: str) -> DataFrame:
    """One ad-view fact per ad load or show event."""
    return _fact(spark, root, "fact_ad_view")


def iap_facts(spark: SparkSession, root: str) -> DataFrame:
    """One offer fact per offer show, click or purchase event."""
    return _fact(spark, root, "fact_iap")


def purchase_action_facts(spark: SparkSession, root: str) -> DataFrame:
    """One purchase fact per completed purchase (successful ones for video apps)."""
    return _fact(spark, root, "fact_purchase_action")


def cancel_purchase_facts(spark: SparkSession, root: str) -> DataFrame:
    """One cancelled-purchase fact per failed purchase of a video app."""
    return _fact(spark, root, "fact_cancel_purchase_action")


def level_event_facts(spark: SparkSession, root: str) -> DataFrame:
    """Level plays, ends and second chances of game apps in one table."""
    return _fact(spark, root, "fact_level_event")


def item_transaction_facts(spark: SparkSession, root: str) -> DataFrame:
    """One item transaction per listed item of a resource event."""
    return _fact(spark, root, "fact_item_transaction")


def player_action_facts(spark: SparkSession, root: str) -> DataFrame:
    """One player-action fact per player change of a game app."""
    return _fact(spark, root, "fact_player_action")


def player_activity_facts(spark: SparkSession, root: str) -> DataFrame:
    """One activity fact per session start or first open."""
    return _fact(spark, root, "fact_player_activity")


def screen_facts(spark: SparkSession, root: str) -> DataFrame:
    """One screen fact per screen play or end of app and video apps."""
    return _fact(spark, root, "fact_screen")


def user_behavior_facts(spark: SparkSession, root: str) -> DataFrame:
    """One behavior fact per in-app behavior event of app and video apps."""
    return _fact(spark, root, "fact_user_behavior")


def movie_info_facts(spark: SparkSession, root: str) -> DataFrame:
    """One movie-info fact per movie info event of app and video apps."""
    return _fact(spark, root, "fact_movie_info")


def init_movie_facts(spark: SparkSession, root: str) -> DataFrame:
    """One movie-start fact per init movie event of video apps."""
    return _fact(spark, root, "fact_init_movie")


def movie_click_facts(spark: SparkSession, root: str) -> DataFrame:
    """One movie-click fact per movie click of video apps."""
    return _fact(spark, root, "fact_movie_click")


def api_call_facts(spark: SparkSession, root: str) -> DataFrame:
    """One API-call fact per client API call of video apps."""
    return _fact(spark, root, "fact_api_call")


def user_login_facts(spark: SparkSession, root: str) -> DataFrame:
    """One login fact per login of video apps."""
    return _fact(spark, root, "fact_user_login")


def purchase_fail_report_facts(spark: SparkSession, root: str) -> DataFrame:
    """One fact per purchase failure report of video apps."""
    return _fact(spark, root, "fact_purchase_fail_report")


def feedback_facts(spark: SparkSession, root: str) -> DataFrame:
    """One feedback fact per feedback event of video apps."""
    return _fact(spark, root, "fact_feedback")


# ---------------------------------------------------------------- seeds


def calendar_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Shared calendar around the as-of day plus the 19700101 sentinel."""
    return seeds.calendar_dimension(spark, None, LoadConfig.from_session(spark).as_of)


def time_of_day_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Shared time of day: one row per second."""
    return seeds.time_dimension(spark, None)


def language_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The shared language dimension grown from empty."""
    return seeds.language_dimension(spark, None, rec.read_table(spark, root, "language_list"))


def currency_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Shared currencies from the currency list, ordered by code."""
    return seeds.currency_dimension(spark, None, rec.read_table(spark, root, "currency_list")).orderBy("currency_code")


def event_type_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The 23 routed event names with fixed ids."""
    return seeds.event_type_dimension(spark, None)


def platform_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The two platforms whose ids the platform key rule uses."""
    return seeds.platform_dimension(spark, None)


