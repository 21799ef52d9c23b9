"""Reports for running the games: where players stop, what clients sent but never arrived, and each tenant's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.config import LoadConfig
from starloom.functions.columns import is_staging_topic, price_decimal, utc_date
from starloom.operators.lookup import bounded_broadcast
from starloom.plans import loads
from starloom.plans.facts import currency_codes, match_code, purchased
from starloom.plans.quality import reject_reason
from starloom.plans.tenants import with_tenant
from starloom.sources import records as rec

# ---------------------------------------------------------------- players


def level_drop_off(spark: SparkSession, root: str) -> DataFrame:
    """Per game and level: players who played it, who got at least that far, and who never got beyond it.

    Plays and ends of levels with a number count, whatever the mode; repeated
    events change nothing.
    """
    facts = loads.level_event_facts(spark, root)
    played = facts.where(F.col("event_name").isin("level_play", "level_end") & F.col("level_number").isNotNull())
    by_player = Window.partitionBy("topic", "user_uuid")
    levels = (
        played.select("topic", "user_uuid", "level_number").distinct()
        .withColumn("highest", F.max("level_number").over(by_player))
        .groupBy("topic", "level_number")
        .agg(F.count("*").alias("players"), F.count_if(F.col("highest") == F.col("level_number")).alias("stopped"))
    )
    # From here on there is one row per level of a game.
    upwards = Window.partitionBy("topic").orderBy(F.col("level_number").desc())
    return levels.withColumn("reached", F.sum("stopped").over(upwards)).select(
        "topic", "level_number", "players", "reached", "stopped", (F.col("stopped") / F.col("reached")).alias("drop_rate")
    )


# Sequence numbers that one task orders at a time for one user.
NUMBERS_PER_BLOCK = 1 << 16


def sequence_gaps(events: DataFrame) -> DataFrame:
    """Gaps between the sequence numbers of each tenant's user, with the event times on either side.

    Resends and repeated numbers count once.  A user's numbers are ordered in
    blocks of NUMBERS_PER_BLOCK, and then the blocks' ends, so that no task
    orders all events of a busy user.
    """
    user = ["topic", "user_id"]
    numbers = (
        events.where(F.col("sequence_id").isNotNull())
        .groupBy(*user, F.col("sequence_id").cast("long").alias("number"))
        .agg(F.min("_ts").alias("first_ts"), F.max("_ts").alias("last_ts"))
        .withColumn("block", F.floor(F.col("number") / NUMBERS_PER_BLOCK))
    )
    point = F.struct("number", "first_ts", "last_ts")
    within = numbers.select(
        *user, F.lag(point).over(Window.partitionBy(*user, "block").orderBy("number")).alias("before"), point.alias("after")
    )
    ends = numbers.groupBy(*user, "block").agg(F.min_by(point, "number").alias("after"), F.max_by(point, "number").alias("last"))
    between = ends.select(*user, F.lag("last").over(Window.partitionBy(*user).orderBy("block")).alias("before"), "after")
    missing = F.col("after.number") - F.col("before.number") - 1
    return within.unionByName(between).where(missing > 0).select(
        *user,
        F.col("before.number").cast("int").alias("before_gap"),
        F.col("after.number").cast("int").alias("after_gap"),
        missing.alias("missing"),
        F.col("before.last_ts").alias("last_ts"),
        F.col("after.first_ts").alias("next_ts"),
    )


def event_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Events that clients numbered but the warehouse never received, as gaps per user."""
    return sequence_gaps(rec.production_events(rec.read_table(spark, root, "app_events")))


# ---------------------------------------------------------------- tenants


def daily_summary(records: DataFrame, catalog: DataFrame, currency_list: DataFrame, cfg: LoadConfig) -> DataFrame:
    """Events, users, purchases, revenue per currency and rejected records per production tenant and broker day.

    Records are parsed once.  They are first summed per user and currency, so a
    busy user sends a few rows on.
    """
    listed = bounded_broadcast(catalog.select("topic").distinct())
    own = records.where(~is_staging_topic("topic", cfg.staging_marker)).join(listed, "topic", "left_semi")
    parsed = rec.unique_records(with_tenant(rec.with_envelope(own), catalog).select(
        *rec.RECORD_KEY, utc_date(F.unix_millis("broker_ts")).alias("broker_day"), "parseable", "event_name", "profile",
        "user_property", F.create_map(*(x for k in ("status", "price", "currencyCode") for x in (F.lit(k), F.col("event_data")[k]))).alias("event_data"),
    ))
    user_id = F.when(F.col("parseable"), F.col("user_property")["user_id"])
    bought = F.coalesce(user_id.isNotNull() & purchased(), F.lit(False))
    rows = match_code(
        parsed.withColumns({"user_id": user_id, "bought": bought, "rejected": reject_reason().isNotNull()}),
        F.when(bought, F.col("event_data")["currencyCode"]), currency_codes(currency_list), "currency_code",
    )
    day = ["topic", "broker_day"]
    sums = rows.groupBy(*day, "user_id", "currency_code").agg(
        F.count("user_id").alias("events"),
        F.count_if("bought").alias("purchases"),
        F.count_if("rejected").alias("rejected"),
        F.sum(F.when(F.col("bought"), price_decimal(F.col("event_data")["price"])).cast("decimal(20,2)")).alias("revenue"),
    )
    # One row per user of a day counts the user; the others hold further currencies.
    first = F.row_number().over(Window.partitionBy(*day, "user_id").orderBy("currency_code")) == 1
    per_currency = sums.withColumn("new_user", first & F.col("user_id").isNotNull()).groupBy(*day, "currency_code").agg(
        *(F.sum(c).alias(c) for c in ("events", "purchases", "rejected")), F.count_if("new_user").alias("users"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )
    paid = F.when(F.col("currency_code").isNotNull() & F.col("revenue").isNotNull(), F.struct("currency_code", "revenue"))
    return per_currency.groupBy(*day).agg(
        *(F.sum(c).alias(c) for c in ("events", "users", "purchases")), F.map_from_entries(F.collect_list(paid)).alias("revenue"),
        F.sum("rejected").alias("rejected"),
    )


def tenant_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's day for operations: events, users, purchases, revenue per currency and rejected records."""
    tables = (rec.read_table(spark, root, t) for t in ("app_events", "app_catalog", "currency_list"))
    return daily_summary(*tables, LoadConfig.from_session(spark))
