"""Analytic reports over the facts and events of the warehouse.

Every report is an aggregation that Spark runs partially on the map side, so
a tenant, day or user holding a large share of the events sends partial rows
rather than all of its rows through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.config import SENTINEL_DATE_ID, LoadConfig
from starloom.functions.columns import registration_date_key, spine_date_key, utc_date
from starloom.plans import dimensions as dims
from starloom.plans import loads
from starloom.plans.facts import FACTS
from starloom.sources import records as rec

# Precision of the mergeable distinct-count sketch: 2^14 buckets, about 0.8%
# standard error, well inside a 5% bound.
SKETCH_LG_K = 14


def _events(spark: SparkSession, root: str) -> DataFrame:
    return rec.production_events(rec.read_table(spark, root, "app_events"))


def _ratio(num, den):
    return F.when(den != 0, num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- purchases


def daily_purchase_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, purchases and distinct buyers per tenant, package and currency."""
    facts = loads.purchase_action_facts(spark, root)
    return facts.groupBy("topic", "purchase_date_id", "package_name", "currency_code").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_uuid").alias("buyers"),
        F.sum(F.col("price").cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue"),
    )


def top_packages_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The three best-selling packages per tenant, month and currency."""
    facts = loads.purchase_action_facts(spark, root).where(
        F.col("price").isNotNull()
        & F.col("currency_code").isNotNull()
        & (F.col("purchase_date_id") != SENTINEL_DATE_ID)
    )
    per_package = facts.groupBy(
        "topic", (F.col("purchase_date_id") / 100).cast("int").alias("month"), "currency_code", "package_name"
    ).agg(
        F.sum(F.col("price").cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("purchases"),
    )
    w = Window.partitionBy("topic", "month", "currency_code").orderBy(
        F.col("revenue").desc(), F.col("package_name").asc_nulls_last()
    )
    return (
        per_package.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= 3)
        .select("topic", "month", "currency_code", "rank", "package_name", "revenue", "purchases")
    )


def offer_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users who saw, clicked and bought each offer package per tenant."""
    steps = (
        _events(spark, root)
        .where(F.col("event_name").isin("iap_show", "iap_click", "iap_purchase"))
        .select("topic", F.col("event_data")["pack_name"].alias("package_name"), "event_name", "user_id")
        .distinct()
    )
    return steps.groupBy("topic", "package_name").agg(
        F.count(F.when(F.col("event_name") == "iap_show", 1)).alias("shown"),
        F.count(F.when(F.col("event_name") == "iap_click", 1)).alias("clicked"),
        F.count(F.when(F.col("event_name") == "iap_purchase", 1)).alias("bought"),
    )


# ---------------------------------------------------------------- activity


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users and events per tenant and day."""
    cfg = LoadConfig.from_session(spark)
    ev = _events(spark, root).select("topic", "user_id", spine_date_key("_ts", cfg.floor_date_id, cfg.as_of_date_id).alias("date_id"))
    return ev.groupBy("topic", "date_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")
    )


def daily_user_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and day, a mergeable distinct-user sketch (HLL, binary)."""
    cfg = LoadConfig.from_session(spark)
    ev = _events(spark, root).select("topic", "user_id", spine_date_key("_ts", cfg.floor_date_id, cfg.as_of_date_id).alias("date_id"))
    # The sketch skips empty strings, but an empty user id is a user: prefix every id.
    member = F.concat(F.lit("u:"), F.col("user_id"))
    return ev.groupBy("topic", "date_id").agg(F.hll_sketch_agg(member, SKETCH_LG_K).alias("users_sketch"))


def merged_user_estimate(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Distinct users of unions of groups (such as a tenant's month) from stored sketches."""
    return sketches.groupBy(*group_cols).agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch", True)).cast("double").alias("approx_users")
    )


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active users per tenant and day from HLL sketches."""
    return daily_user_sketches(spark, root).select(
        "topic", "date_id", F.hll_sketch_estimate("users_sketch").cast("double").alias("approx_users")
    )


def retention_by_install_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Users of each install-day cohort active again on each of the 30 following days."""
    cfg = LoadConfig.from_session(spark)
    events = _events(spark, root)
    users = (
        dims.first_seen_users(events, ["topic", "user_id"])
        .select("topic", "user_id", registration_date_key("install_day", cfg.floor_date_id, cfg.as_of_date_id).alias("cohort_date_id"))
        .where(F.col("cohort_date_id") != SENTINEL_DATE_ID)
        .withColumn("cohort_day", F.to_date(F.col("cohort_date_id").cast("string"), "yyyyMMdd"))
    )
    active_days = (
        events.select("topic", "user_id", spine_date_key("_ts", cfg.floor_date_id, cfg.as_of_date_id).alias("date_id"))
        .where(F.col("date_id") != SENTINEL_DATE_ID)
        .distinct()
        .withColumn("active_day", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))
    )
    returns = (
        users.join(active_days, ["topic", "user_id"], "inner")
        .withColumn("day_n", F.datediff("active_day", "cohort_day"))
        .where(F.col("day_n").between(0, 30))
        .groupBy("topic", "cohort_date_id", "day_n")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    cohorts = users.groupBy("topic", "cohort_date_id", "cohort_day").agg(F.count(F.lit(1)).alias("cohort_users"))
    last_day = F.lit(cfg.as_of)
    grid = cohorts.select(
        "topic",
        "cohort_date_id",
        "cohort_users",
        F.explode(F.sequence(F.lit(0), F.least(F.lit(30), F.datediff(last_day, "cohort_day")))).alias("day_n"),
    )
    return (
        grid.join(returns, ["topic", "cohort_date_id", "day_n"], "left")
        .select(
            "topic",
            "cohort_date_id",
            "day_n",
            "cohort_users",
            F.coalesce(F.col("active_users"), F.lit(0)).cast("long").alias("active_users"),
        )
        .withColumn("rate", F.col("active_users").cast("double") / F.col("cohort_users").cast("double"))
    )


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and client session: user, first and last event time, events and length."""
    ev = _events(spark, root).where(F.col("session_id").isNotNull())
    return (
        ev.groupBy("topic", "session_id")
        .agg(
            F.min("user_id").alias("user_id"),
            F.count(F.lit(1)).alias("events"),
            F.min("_ts").alias("first_ts"),
            F.max("_ts").alias("last_ts"),
            F.count_distinct("event_name").alias("distinct_names"),
        )
        .withColumn("length_s", F.expr("(last_ts - first_ts) div 1000"))
        .select("topic", "session_id", "user_id", "events", "first_ts", "last_ts", "length_s", "distinct_names")
    )


# ---------------------------------------------------------------- game play


def level_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Plays, ends, wins, second chances and mean play time per level of game apps."""
    facts = loads.level_event_facts(spark, root).where(F.col("level_number").isNotNull())
    name = F.col("event_name")
    ends = F.count(F.when(name == "level_end", 1))
    wins = F.count(F.when((name == "level_end") & (F.lower(F.trim(F.col("result"))) == "win"), 1))
    return (
        facts.groupBy("topic", "level_number", "mode")
        .agg(
            F.count(F.when(name == "level_play", 1)).alias("plays"),
            ends.alias("ends"),
            wins.alias("wins"),
            F.count(F.when(name == "level_second_chance", 1)).alias("second_chances"),
            F.avg(F.when(name == "level_end", F.col("play_time"))).alias("avg_play_time"),
        )
        .withColumn("win_rate", _ratio(F.col("wins"), F.col("ends")))
    )


def ad_show_success_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily ad loads and shows with success rate and mean load time per tenant and format."""
    facts = loads.ad_view_facts(spark, root)
    return (
        facts.groupBy("topic", "view_date_id", "ad_format", "event_name")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count(F.when(F.col("is_success"), 1)).alias("successes"),
            F.avg("load_time").alias("avg_load_time"),
        )
        .withColumn("success_rate", _ratio(F.col("successes"), F.col("views")))
        .select("topic", "view_date_id", "ad_format", "event_name", "views", "successes", "success_rate", "avg_load_time")
    )


def ad_load_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 95th percentile ad load time per tenant and ad format (rank error 1e-4)."""
    facts = loads.ad_view_facts(spark, root).where((F.col("event_name") == "ad_load") & F.col("load_time").isNotNull())
    q = F.percentile_approx("load_time", [0.5, 0.95], 10000)
    return facts.groupBy("topic", "ad_format").agg(F.count(F.lit(1)).alias("samples"), q.alias("_q")).select(
        "topic",
        "ad_format",
        "samples",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p95"),
    )


def item_economy_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily sinks and sources of each item per tenant."""
    facts = loads.item_transaction_facts(spark, root)
    qty = F.col("quantity").cast("long")
    kind = F.col("transaction_type")
    return (
        facts.groupBy("topic", "transaction_date_id", "item_type_name", "item_name")
        .agg(
            F.coalesce(F.sum(F.when(kind == "source", qty)), F.lit(0)).cast("long").alias("earned"),
            F.coalesce(F.sum(F.when(kind == "sink", qty)), F.lit(0)).cast("long").alias("sunk"),
            F.count(F.lit(1)).alias("transactions"),
        )
        .withColumn("net", F.col("earned") - F.col("sunk"))
        .select("topic", "transaction_date_id", "item_type_name", "item_name", "earned", "sunk", "net", "transactions")
    )


def api_call_health(spark: SparkSession, root: str) -> DataFrame:
    """Daily API call volume, failures and mean latency per tenant and call type."""
    facts = loads.api_call_facts(spark, root)
    status = F.col("api_call_status")
    return (
        facts.groupBy("topic", "date_id", "api_type_name")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count(F.when(status == F.lit(False), 1)).alias("failures"),
            F.count(F.when(status.isNull(), 1)).alias("unknown_status"),
            F.avg("api_call_duration").alias("avg_duration"),
        )
        .withColumn("failure_rate", _ratio(F.col("failures"), F.col("calls")))
    )


def movie_watch_time(spark: SparkSession, root: str) -> DataFrame:
    """Watch time, viewers and episodes per movie of app and video tenants."""
    facts = loads.movie_info_facts(spark, root).where(F.col("movie_id").isNotNull())
    return facts.groupBy("topic", "movie_id").agg(
        F.coalesce(F.sum(F.col("time_watching").cast("long")), F.lit(0)).cast("long").alias("watch_time"),
        F.count_distinct("user_uuid").alias("viewers"),
        F.count_distinct("ep_id").alias("episodes"),
        F.count(F.lit(1)).alias("reports"),
    )


# ---------------------------------------------------------------- delivery


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late events reach the broker, per topic, broker day and lateness bucket."""
    parsed = rec.with_envelope(rec.read_table(spark, root, "app_events")).where(F.col("parseable"))
    rows = rec.unique_records(parsed.select(*rec.RECORD_KEY, "broker_ts", "_ts"))
    broker_ms = F.unix_millis(F.col("broker_ts"))
    # A client time near the 64-bit minimum would overflow; its lag (huge) then counts as over_7d.
    lag = F.try_subtract(broker_ms, F.col("_ts"))
    bucket = (
        F.when(F.col("_ts").isNull(), "no_ts")
        .when(lag < -300_000, "ahead")
        .when(lag < 3_600_000, "under_1h")
        .when(lag < 86_400_000, "1h_to_1d")
        .when(lag < 604_800_000, "1d_to_7d")
        .otherwise("over_7d")
    )
    return (
        rows.select("topic", utc_date(broker_ms).alias("broker_day"), bucket.alias("bucket"), lag.alias("lag"))
        .groupBy("topic", "broker_day", "bucket")
        .agg(F.count(F.lit(1)).alias("records"), F.max("lag").alias("_max_lag"))
        .withColumn("max_lag_s", F.expr("_max_lag div 1000"))
        .drop("_max_lag")
    )


def client_resend_report(spark: SparkSession, root: str) -> DataFrame:
    """Identical messages delivered again at new offsets, per topic."""
    recs = rec.read_table(spark, root, "app_events").where(F.col("value").isNotNull() & (F.length("value") > 0))
    per_value = (
        rec.unique_records(recs.select(*rec.RECORD_KEY, "value"))
        .groupBy("topic", "value")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        per_value.groupBy("topic")
        .agg(
            F.sum("copies").cast("long").alias("records"),
            F.count(F.lit(1)).alias("distinct_messages"),
            F.count(F.when(F.col("copies") >= 2, 1)).alias("resent_messages"),
        )
        .withColumn("extra_copies", F.col("records") - F.col("distinct_messages"))
    )


# ---------------------------------------------------------------- key coverage

# Per fact, the dimension keys it resolves and the natural columns behind each.
_COVERAGE = {
    "ad_view": ("fact_ad_view", loads.ad_view_facts),
    "iap": ("fact_iap", loads.iap_facts),
    "purchase_action": ("fact_purchase_action", loads.purchase_action_facts),
    "item_transaction": ("fact_item_transaction", loads.item_transaction_facts),
}


def fact_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, fact and key: fact rows and rows whose key did not resolve."""
    parts = []
    for fact, (table, build) in _COVERAGE.items():
        keys = FACTS[table].natural_keys
        df = build(spark, root)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for key_name, cols in keys.items():
            missing = F.lit(False)
            for c in cols:
                missing = missing | F.col(c).isNull()
            aggs.append(F.count(F.when(missing, 1)).alias(f"u_{key_name}"))
        per_topic = df.groupBy("topic").agg(*aggs)
        stack = ", ".join(f"'{k}', u_{k}" for k in keys)
        parts.append(
            per_topic.select(
                "topic",
                F.lit(fact).alias("fact"),
                "rows",
                F.expr(f"stack({len(keys)}, {stack}) as (key_name, unresolved)"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("topic", "fact", "key_name", "rows", "unresolved")


# ---------------------------------------------------------------- users over time


def new_vs_returning_users(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and trusted day: active users, those on their first trusted day, and returning ones."""
    cfg = LoadConfig.from_session(spark)
    days = (
        _events(spark, root)
        .select("topic", "user_id", spine_date_key("_ts", cfg.floor_date_id, cfg.as_of_date_id).alias("date_id"))
        .where(F.col("date_id") != SENTINEL_DATE_ID)
        .distinct()
    )
    # At most one row per user and day reaches the window, so a busy user stays small.
    first = days.withColumn("_first", F.min("date_id").over(Window.partitionBy("topic", "user_id")))
    return (
        first.groupBy("topic", "date_id")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count(F.when(F.col("date_id") == F.col("_first"), 1)).alias("new_users"),
        )
        .withColumn("returning_users", F.col("active_users") - F.col("new_users"))
    )


def user_purchase_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, user and currency: purchases, revenue and first and last trusted purchase day."""
    facts = loads.purchase_action_facts(spark, root)
    trusted = F.when(F.col("purchase_date_id") != SENTINEL_DATE_ID, F.col("purchase_date_id"))
    return facts.groupBy("topic", "user_uuid", "currency_code").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum(F.col("price").cast("decimal(20,2)")).cast("decimal(20,2)").alias("revenue"),
        F.min(trusted).alias("first_purchase_date_id"),
        F.max(trusted).alias("last_purchase_date_id"),
    )
