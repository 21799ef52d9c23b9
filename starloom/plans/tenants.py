"""Tenants: which app a topic belongs to and which tables its profile has.

A tenant is one topic.  The app catalog names its app and its profile
(`game`, `app` or `video`), and the profile decides which facts it loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import environment
from starloom.operators.lookup import bounded_broadcast

# The 23 routed event names, in the order of their fixed event-type ids (1 to 23).
ROUTED_EVENTS = [
    "iap_show",
    "iap_click",
    "iap_purchase",
    "ad_load",
    "ad_show",
    "level_play",
    "level_end",
    "level_second_chance",
    "resource_sink",
    "resource_earn",
    "session_start",
    "player_change",
    "screen_play",
    "screen_end",
    "behavior",
    "first_open",
    "movie_info",
    "api_call",
    "init_movie",
    "movie_click",
    "login",
    "purchase_fail_report",
    "feedback",
]

# Event names each profile routes to its facts.
_COMMON = ["iap_show", "iap_click", "iap_purchase", "resource_sink", "resource_earn", "ad_load", "ad_show", "session_start", "first_open"]
_APP = _COMMON + ["screen_play", "screen_end", "behavior", "movie_info"]
PROFILE_EVENTS: dict[str, list[str]] = {
    "game": _COMMON + ["level_play", "level_end", "level_second_chance", "player_change"],
    "app": _APP,
    "video": _APP + ["api_call", "init_movie", "movie_click", "login", "purchase_fail_report", "feedback"],
}


def catalog_side(catalog: DataFrame) -> DataFrame:
    """The catalog cut to the columns lookups need, broadcast once its size is checked."""
    return bounded_broadcast(
        catalog.select(
            F.col("topic").alias("_cat_topic"),
            F.col("app_name").alias("catalog_app_name"),
            F.col("profile"),
        )
    )


def with_tenant(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the topic's catalog app name and profile (NULL for unknown topics)."""
    side = catalog_side(catalog)
    return df.join(side, df["topic"] == side["_cat_topic"], "left").drop("_cat_topic")


def routed_in_profile() -> Column:
    """True when the event name is one the tenant's profile loads."""
    cond = F.lit(False)
    for profile, names in PROFILE_EVENTS.items():
        cond = cond | ((F.col("profile") == profile) & F.col("event_name").isin(*names))
    return cond


def select_topics(records: DataFrame, topics: list[str] | None = None, staging: bool | None = None,
                  staging_marker: str = "test") -> DataFrame:
    """Records of chosen topics: an exact list, and/or only staging (True) or production (False) ones."""
    from starloom.functions.columns import is_staging_topic

    out = records
    if topics is not None:
        out = out.where(F.col("topic").isin(*topics))
    if staging is not None:
        flag = is_staging_topic("topic", staging_marker)
        out = out.where(flag if staging else ~flag)
    return out


def topic_routing(records: DataFrame, staging_marker: str = "test", topic_prefix: str = "topic_game.com.") -> DataFrame:
    """One row per topic: environment, warehouse namespace, raw table and record count.

    `topic_game.com.x.y` gives namespace `game_x_y_schema` and raw table
    `com_x_y`; a topic without the prefix gets NULL names.  Records are
    counted once per coordinate.
    """
    counts = (
        records.select("topic", "kafka_partition", "kafka_offset")
        .dropDuplicates()
        .groupBy("topic")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    has_prefix = F.col("topic").startswith(topic_prefix)
    rest = F.translate(F.substring(F.col("topic"), len(topic_prefix) + 1, 1 << 30), ".", "_")
    return counts.select(
        "topic",
        environment("topic", staging_marker).alias("env"),
        F.when(has_prefix, F.concat(F.lit("game_"), rest, F.lit("_schema"))).alias("namespace"),
        F.when(has_prefix, F.concat(F.lit("com_"), rest)).alias("raw_table"),
        "records",
    )
