"""Dimension specs and their candidate members.

Each dimension is declared once: its natural key, which key parts match NULL
to NULL, its id column and attributes, and how to read candidate members from
production events.  Growth (anti-join plus fresh keys) is the same operator
for all of them (`starloom.operators.grow`).

Tenant-scoped dimensions carry the tenant topic in their key, so one plan
grows every tenant at once instead of looping over topics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import LoadConfig
from starloom.functions.columns import lenient_int, platform_key, registration_date_key
from starloom.operators.firsts import first_per_key
from starloom.operators.grow import grow_dimension
from starloom.operators.keys import LARGE_NUMBERING_BUCKETS, NUMBERING_BUCKETS
from starloom.operators.pairs import explode_pairs
from starloom.plans.tenants import with_tenant
from starloom.session import ensure_checkpoint_dir

IAP_EVENTS = ["iap_show", "iap_click", "iap_purchase"]
AD_EVENTS = ["ad_load", "ad_show"]
RESOURCE_EVENTS = ["resource_sink", "resource_earn"]
POSITION_EVENTS = AD_EVENTS + IAP_EVENTS + RESOURCE_EVENTS


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and fed.

    candidates(events, ctx, by) returns one row per natural key with the
    attribute columns, all named as in the stored table; with `by` columns
    (such as a batch id) it returns one row per key and value of those columns.
    """

    table: str
    key: list[str]
    id_col: str
    columns: list[str]
    schema: str
    candidates: Callable[..., DataFrame]
    null_safe: list[str] = field(default_factory=list)
    scope: str = "tenant"
    needs_catalog: bool = False
    large: bool = False


@dataclass
class DimContext:
    """Inputs some candidate readers need beyond the events."""

    config: LoadConfig
    catalog: DataFrame | None = None


def _ed(name: str):
    return F.col("event_data")[name]


def _names(events: DataFrame, names: list[str]) -> DataFrame:
    return events.where(F.col("event_name").isin(*names))


def _with_profile(events: DataFrame, ctx: DimContext, profiles: list[str]) -> DataFrame:
    if ctx.catalog is None:
        raise ValueError("this dimension needs the app catalog")
    return with_tenant(events, ctx.catalog).where(F.col("profile").isin(*profiles))


def game_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        events.where(F.col("app_name").isNotNull())
        .select(*by, F.col("app_name").alias("game_name"), platform_key("platform").alias("platform_id"))
        .distinct()
    )


def location_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    pairs = events.where(F.col("country_code").isNotNull() & F.col("country_city").isNotNull()).select(
        *by, "country_code", F.col("country_city").alias("city"), "_ts", "sequence_id", F.col("country_name").alias("country")
    )
    return first_per_key(pairs, [*by, "country_code", "city"], ["_ts", "sequence_id"], ["country"]).select(
        *by, "country", "country_code", "city"
    )


def device_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        events.where(F.col("device_info").isNotNull() & F.col("platform").isNotNull())
        .select(*by, "device_info", "platform")
        .distinct()
    )


USER_ATTRS = ["install_day", "device_info", "platform", "country_code", "country_city", "language"]


def first_seen_users(events: DataFrame, key: list[str]) -> DataFrame:
    """Per user, the user properties of the first event (time, sequence, then attributes)."""
    return first_per_key(
        events.select(*key, "_ts", "sequence_id", *USER_ATTRS), key, ["_ts", "sequence_id"], USER_ATTRS
    )


def user_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    if ctx.catalog is None:
        raise ValueError("the user dimension needs the app catalog")
    cfg = ctx.config
    tenants = with_tenant(events, ctx.catalog).where(F.col("catalog_app_name").isNotNull())
    firsts = first_seen_users(
        tenants.withColumn("app_name", F.col("catalog_app_name")).withColumn("user_uuid", F.col("user_id")),
        [*by, "app_name", "user_uuid"],
    )
    return firsts.select(
        *by,
        "app_name",
        "user_uuid",
        "device_info",
        "platform",
        "country_code",
        "country_city",
        "language",
        registration_date_key("install_day", cfg.floor_date_id, cfg.as_of_date_id).alias("registration_date_id"),
    )


def game_version_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        events.where(F.col("app_name").isNotNull() & F.col("app_version").isNotNull())
        .select(
            *by,
            "topic",
            F.col("app_name").alias("game_name"),
            platform_key("platform").alias("platform_id"),
            F.col("app_version").alias("version_number"),
        )
        .distinct()
    )


def level_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        events.select(*by, "topic", lenient_int("level").alias("level_number"), lenient_int("mode").alias("mode"))
        .where(F.col("level_number").isNotNull())
        .distinct()
    )


def ad_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        _names(events, AD_EVENTS)
        .select(*by, _ed("ad_format").alias("ad_format"), _ed("ad_platform").alias("ad_platform"), _ed("ad_network").alias("ad_network"))
        .where(F.col("ad_format").isNotNull() & F.col("ad_platform").isNotNull() & F.col("ad_network").isNotNull())
        .distinct()
    )


def position_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        _names(events, POSITION_EVENTS)
        .select(*by, "topic", _ed("position").alias("position"))
        .where(F.col("position").isNotNull())
        .distinct()
    )


def package_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return _names(events, IAP_EVENTS).select(*by, "topic", _ed("pack_name").alias("package_name")).distinct()


def show_type_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        _names(events, IAP_EVENTS)
        .select(*by, "topic", _ed("show_type").alias("show_type"))
        .where(F.col("show_type").isNotNull())
        .distinct()
    )


def _resource_events(events: DataFrame) -> DataFrame:
    return _names(events, RESOURCE_EVENTS).where(
        _ed("resource_name").isNotNull() & _ed("resource_amount").isNotNull()
    )


def item_type_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        _resource_events(events)
        .select(*by, "topic", _ed("resource_type").alias("item_type_name"))
        .where(F.col("item_type_name").isNotNull())
        .distinct()
    )


def item_pairs(events: DataFrame) -> DataFrame:
    """Resource events paired into (item name, amount) rows."""
    base = _names(events, RESOURCE_EVENTS).withColumn("_names", _ed("resource_name")).withColumn(
        "_amounts", _ed("resource_amount")
    )
    return explode_pairs(base, "_names", "_amounts", "item_name", "amount_text").drop("_names", "_amounts")


def item_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    pairs = item_pairs(events.select(*by, "topic", "event_name", "event_data"))
    return (
        pairs.select(*by, "topic", _ed("resource_type").alias("item_type_name"), "item_name")
        .where(F.col("item_type_name").isNotNull() & F.col("item_name").isNotNull())
        .distinct()
    )


def movie_type_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        _with_profile(_names(events, ["movie_info"]), ctx, ["app", "video"])
        .select(*by, "topic", _ed("type").alias("movie_type_name"))
        .where(F.col("movie_type_name").isNotNull())
        .distinct()
    )


def api_type_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        _with_profile(_names(events, ["api_call"]), ctx, ["video"])
        .select(*by, "topic", _ed("type").alias("api_type_name"))
        .where(F.col("api_type_name").isNotNull())
        .distinct()
        .withColumn("api_type_desc", F.lit(None).cast("string"))
    )


def movie_place_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        _with_profile(_names(events, ["init_movie"]), ctx, ["video"])
        .select(*by, "topic", _ed("place").alias("movie_place"))
        .where(F.col("movie_place").isNotNull())
        .distinct()
    )


def email_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return _with_profile(_names(events, ["feedback"]), ctx, ["video"]).select(*by, _ed("email").alias("email")).distinct()


def feedback_candidates(events: DataFrame, ctx: DimContext, by: tuple[str, ...] = ()) -> DataFrame:
    return (
        _with_profile(_names(events, ["feedback"]), ctx, ["video"])
        .select(*by, "topic", _ed("feedback").alias("feedback"))
        .distinct()
    )


DIMENSIONS: dict[str, DimensionSpec] = {
    s.table: s
    for s in [
        DimensionSpec("dim_game", ["game_name", "platform_id"], "game_id", ["game_id", "game_name", "platform_id"],
                      "game_id bigint, game_name string, platform_id int", game_candidates, scope="shared"),
        DimensionSpec("dim_location", ["country_code", "city"], "location_id", ["location_id", "country", "country_code", "city"],
                      "location_id bigint, country string, country_code string, city string", location_candidates, scope="shared"),
        DimensionSpec("dim_device", ["device_info", "platform"], "device_id", ["device_id", "device_info", "platform"],
                      "device_id bigint, device_info string, platform string", device_candidates, scope="shared"),
        DimensionSpec("dim_user", ["app_name", "user_uuid"], "user_key",
                      ["user_key", "app_name", "user_uuid", "device_info", "platform", "country_code", "country_city", "language", "registration_date_id"],
                      "user_key bigint, app_name string, user_uuid string, device_info string, platform string, country_code string, "
                      "country_city string, language string, registration_date_id int",
                      user_candidates, scope="app", needs_catalog=True, large=True),
        DimensionSpec("dim_game_version", ["topic", "game_name", "platform_id", "version_number"], "version_id",
                      ["version_id", "topic", "game_name", "platform_id", "version_number"],
                      "version_id bigint, topic string, game_name string, platform_id int, version_number string", game_version_candidates),
        DimensionSpec("dim_level", ["topic", "level_number", "mode"], "level_id", ["level_id", "topic", "level_number", "mode"],
                      "level_id bigint, topic string, level_number int, mode int", level_candidates, null_safe=["mode"]),
        DimensionSpec("dim_ad", ["ad_format", "ad_platform", "ad_network"], "ad_id", ["ad_id", "ad_format", "ad_platform", "ad_network"],
                      "ad_id bigint, ad_format string, ad_platform string, ad_network string", ad_candidates, scope="shared"),
        DimensionSpec("dim_game_position", ["topic", "position"], "game_position_id", ["game_position_id", "topic", "position"],
                      "game_position_id bigint, topic string, position string", position_candidates),
        DimensionSpec("dim_package", ["topic", "package_name"], "package_id", ["package_id", "topic", "package_name"],
                      "package_id bigint, topic string, package_name string", package_candidates, null_safe=["package_name"]),
        DimensionSpec("dim_show_type", ["topic", "show_type"], "show_type_id", ["show_type_id", "topic", "show_type"],
                      "show_type_id bigint, topic string, show_type string", show_type_candidates),
        DimensionSpec("dim_item_type", ["topic", "item_type_name"], "item_type_id", ["item_type_id", "topic", "item_type_name"],
                      "item_type_id bigint, topic string, item_type_name string", item_type_candidates),
        DimensionSpec("dim_item", ["topic", "item_type_name", "item_name"], "item_id", ["item_id", "topic", "item_type_name", "item_name"],
                      "item_id bigint, topic string, item_type_name string, item_name string", item_candidates, large=True),
        DimensionSpec("dim_movie_type", ["topic", "movie_type_name"], "movie_type_id", ["movie_type_id", "topic", "movie_type_name"],
                      "movie_type_id bigint, topic string, movie_type_name string", movie_type_candidates, needs_catalog=True),
        DimensionSpec("dim_api_type", ["topic", "api_type_name"], "api_type_id", ["api_type_id", "topic", "api_type_name", "api_type_desc"],
                      "api_type_id bigint, topic string, api_type_name string, api_type_desc string", api_type_candidates, needs_catalog=True),
        DimensionSpec("dim_movie_place", ["topic", "movie_place"], "movie_place_id", ["movie_place_id", "topic", "movie_place"],
                      "movie_place_id bigint, topic string, movie_place string", movie_place_candidates, needs_catalog=True),
        DimensionSpec("dim_email", ["email"], "email_id", ["email_id", "email"], "email_id bigint, email string",
                      email_candidates, null_safe=["email"], scope="shared", needs_catalog=True, large=True),
        DimensionSpec("dim_feedback", ["topic", "feedback"], "feedback_id", ["feedback_id", "topic", "feedback"],
                      "feedback_id bigint, topic string, feedback string", feedback_candidates, null_safe=["feedback"],
                      needs_catalog=True, large=True),
    ]
}

# Core dimensions grown from every identified event, in load order.
CORE_DIMENSIONS = ["dim_game", "dim_location", "dim_device", "dim_user", "dim_game_version", "dim_level"]
# Event columns that core dimensions read; an event's own data, its widest column, is not among them.
CORE_COLUMNS = ["topic", "_ts", "sequence_id", "user_id", "app_name", "app_version", "country_name", "level", "mode", *USER_ATTRS]


def empty_dimension(spark: SparkSession, spec: DimensionSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)


def grow(spec: DimensionSpec, stored: DataFrame, events: DataFrame, ctx: DimContext, stored_is_empty: bool = False) -> DataFrame:
    """New members of one dimension for a batch of production events."""
    candidates = spec.candidates(events, ctx)
    return grow_dimension(stored, candidates, spec.key, spec.id_col, spec.null_safe,
                          num_partitions=numbering_buckets(spec), large_dimension=spec.large and not stored_is_empty)


def numbering_buckets(spec: DimensionSpec) -> int:
    """Fixed numbering bucket count of a dimension (more for tables that grow with users)."""
    return LARGE_NUMBERING_BUCKETS if spec.large else NUMBERING_BUCKETS


def dimension_from_events(spark: SparkSession, table: str, events: DataFrame, ctx: DimContext) -> DataFrame:
    """A dimension grown from empty over the given events."""
    spec = DIMENSIONS[table]
    return grow(spec, empty_dimension(spark, spec), events, ctx, stored_is_empty=True)


def grow_by_batch(spec: DimensionSpec, stored: DataFrame, events: DataFrame, ctx: DimContext, batch_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Members added by each batch when batches are loaded in `batch_col` order.

    Equivalent to growing batch after batch: a member joins in the first batch
    holding its key, with that batch's first-seen attributes, and receives the
    key the batch-by-batch load would issue (stored maximum, then each
    batch's members numbered after the earlier batches').  One distributed job
    replaces a loop over batches.
    """
    from starloom.operators.grow import new_members
    from starloom.operators.keys import max_key, with_surrogate_keys

    per_batch = spec.candidates(events, ctx, (batch_col,))
    attrs = [c for c in per_batch.columns if c not in spec.key and c != batch_col]
    first = per_batch.groupBy(*spec.key).agg(
        F.min_by(F.struct(batch_col, *attrs), F.col(batch_col)).alias("_f")
    ).select(*spec.key, *[F.col("_f")[c].alias(c) for c in [batch_col, *attrs]])
    # Numbering reads the new members twice, to count each bucket and to number its
    # rows; keeping them in the checkpoint folder saves finding them a second time.
    ensure_checkpoint_dir(events.sparkSession)
    fresh = new_members(first, stored, spec.key, spec.null_safe).checkpoint(eager=True)
    return with_surrogate_keys(
        fresh, spec.key, spec.id_col, base=max_key(stored, spec.id_col), num_partitions=num_partitions or numbering_buckets(spec),
        group_col=batch_col
    )
