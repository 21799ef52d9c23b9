"""starloom: load mobile-app telemetry into per-tenant star schemas with Spark.

Broker records (topic, partition, offset, JSON envelope) are parsed once,
archived raw, flattened into identified events, used to grow insert-only
dimensions with stable surrogate keys, and routed into append-only fact
tables.  Every step is a DataFrame transformation, so the same code serves a
batch backfill and a Structured Streaming micro-batch.
"""

from starloom.config import LoadConfig

__all__ = ["LoadConfig"]
