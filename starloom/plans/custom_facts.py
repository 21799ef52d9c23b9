"""Fact tables that a user declares: event names, payload fields and lookups.

A declaration is all that a new event needs to be loaded into a stored table
with keys.  The load also grows the dimensions that the declaration looks up,
the user's own ones included.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.config import LoadConfig
from starloom.functions.columns import lenient_bool, lenient_int, price_decimal
from starloom.operators.grow import grow_dimension
from starloom.operators.lookup import lookup
from starloom.plans.dimensions import DIMENSIONS
from starloom.plans.facts import FactInputs, FactSpec, build_fact, level_columns
from starloom.plans.warehouse import CARRIED, References, Warehouse, grow_dimensions, resolve_keys, tenant_events
from starloom.session import run_folder
from starloom.sources import layered, tables
from starloom.sources import records as rec

CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    "string": lambda c: c,
    "int": lenient_int,
    "bool": lenient_bool,
    "decimal": price_decimal,
}


@dataclass(frozen=True)
class PayloadField:
    """A payload field of a declared fact: eventData key, output name and type (a key of CONVERSIONS)."""

    key: str
    name: str
    kind: str = "string"

    def column(self) -> Column:
        return CONVERSIONS[self.kind](F.col("event_data")[self.key]).alias(self.name)


@dataclass(frozen=True)
class FieldLookup:
    """Fields of a declared fact that its stored rows replace by the key of a dimension.

    `fields` maps fact columns to dimension columns.  Members belong to a
    tenant.  A dimension that does not exist yet is made by the first load.
    Values match exactly, NULL included; rows whose fields are all NULL have no key.
    """

    dimension: str
    id_col: str
    fields: dict[str, str]


@dataclass(frozen=True)
class CustomFact:
    """A fact declared by its user: events, payload fields, lookups and the profiles that have it (all if None)."""

    table: str
    events: list[str]
    fields: list[PayloadField]
    lookups: list[FieldLookup] = field(default_factory=list)
    with_level: bool = False
    profiles: list[str] | None = None
    date_col: str = "date_id"
    time_col: str = "time_id"

    def spec(self) -> FactSpec:
        def columns() -> list[Column]:
            level = level_columns() if self.with_level else []
            return [F.col("event_name").alias("event"), *level, *(f.column() for f in self.fields)]

        return FactSpec(self.table, self.events, self.date_col, self.time_col, columns, profiles=self.profiles)


def _members(spark: SparkSession, wh: Warehouse, look: FieldLookup, natural: DataFrame) -> DataFrame:
    """Stored members of a declared dimension with the batch that each came with."""
    types = ", ".join(f"{d} {natural.schema[f].dataType.simpleString()}" for f, d in look.fields.items())
    return layered.read(spark, wh.path(look.dimension), "loaded_batch", f"{look.id_col} bigint, topic string, {types}, loaded_batch bigint")


def _with_declared_key(spark: SparkSession, wh: Warehouse, natural: DataFrame, look: FieldLookup, batch_id: int) -> DataFrame:
    """Grow one declared dimension by the batch's values and replace them with its keys."""
    if look.dimension in DIMENSIONS:
        raise ValueError(f"{look.dimension} is a standard dimension; a declared one needs its own name")
    named = {"topic": "topic"} | look.fields
    some = F.coalesce(*(F.col(f).cast("string") for f in look.fields)).isNotNull()
    values = natural.where(some).select(*(F.col(f).alias(d) for f, d in named.items())).distinct()
    earlier = _members(spark, wh, look, natural).where(F.col("loaded_batch") < batch_id).drop("loaded_batch")
    key = list(named.values())
    added = grow_dimension(earlier, values, key, look.id_col, null_safe=key).withColumn("loaded_batch", F.lit(batch_id).cast("long"))
    tables.write_batch(added, layered.recent_path(spark, wh.path(look.dimension)), ["loaded_batch"])
    members = _members(spark, wh, look, natural).where(F.col("loaded_batch") <= batch_id)
    return lookup(natural, members, named, look.id_col, null_safe=key).drop(*look.fields)


def load_custom_fact(spark: SparkSession, wh: Warehouse, records: DataFrame, fact: CustomFact, batch_id: int, refs: References,
                     cfg: LoadConfig) -> DataFrame:
    """Load one batch of a declared fact with its keys, and read the stored table.

    Users, versions and levels come from the standard dimensions, which grow by
    the fact's events.  The batch needs a number of its own, above those loaded
    before; loading it again replaces its rows and issues the same keys.
    """
    events = rec.production_events(records, cfg.staging_marker, dedupe=not cfg.records_unique).where(F.col("event_name").isin(*fact.events)).persist()
    try:
        core = ["dim_user", "dim_game_version", *(["dim_level"] if fact.with_level else [])]
        grow_dimensions(spark, wh, events, batch_id, refs, cfg, only=core, count=False)
        rows = build_fact(tenant_events(events, refs.catalog), fact.spec(), cfg, FactInputs(refs.catalog), batch_id, carry=CARRIED)
        for look in fact.lookups:
            rows = _with_declared_key(spark, wh, rows, look, batch_id)
        level = [("dim_level", {c: c for c in ("topic", "level_number", "mode")}, "level_id", "level_id")] if fact.with_level else []
        keyed = resolve_keys(spark, wh, rows, fact.table, batch_id, refs, lookups=level)
        tables.write_batch(keyed, wh.path(fact.table), ["batch_id"])
    finally:
        events.unpersist()
    return spark.read.parquet(wh.path(fact.table)) if tables.path_exists(spark, wh.path(fact.table)) else keyed.limit(0)


# Client crash reports, which no standard fact takes, with the level they happened on.
CRASH_FACT = CustomFact(
    "fact_crash", ["crash"], [PayloadField("reason", "crash_reason")],
    [FieldLookup("dim_crash_reason", "crash_reason_id", {"crash_reason": "crash_reason"})], with_level=True,
)


def custom_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """Crash reports loaded into a declared, keyed fact table, each with its reason joined back."""
    wh = Warehouse(run_folder(spark, "custom-fact"))
    refs = References.from_folder(spark, root)
    stored = load_custom_fact(spark, wh, rec.read_table(spark, root, "app_events"), CRASH_FACT, 0, refs, LoadConfig.from_session(spark))
    reasons = layered.read(spark, wh.path("dim_crash_reason"), "loaded_batch", "crash_reason_id bigint, crash_reason string, loaded_batch bigint")
    return stored.join(reasons.drop("loaded_batch"), "crash_reason_id", "left")
