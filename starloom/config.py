"""Parameters shared by the load and the reports."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

# Date key given to events whose day is unknown or outside the trusted range.
SENTINEL_DATE_ID = 19700101

# Trusted event days are those after DEFAULT_FLOOR_DATE_ID and up to the load's
# as-of day.  Batch jobs over a stored backlog default to the backlog's last
# day; set the session options below to load another backlog.
DEFAULT_FLOOR_DATE_ID = 20241101
DEFAULT_AS_OF = _dt.date(2025, 5, 31)
FLOOR_OPTION = "starloom.floorDateId"
AS_OF_OPTION = "starloom.asOf"


@dataclass(frozen=True)
class LoadConfig:
    """Settings of one warehouse load.

    floor_date_id: event days on or before this yyyyMMdd key are untrusted.
    as_of: last trusted event day; later days are untrusted too.
    staging_marker: a dot-separated topic part that marks staging traffic.
    topic_prefix: prefix that every tenant topic starts with.
    records_unique: the source never repeats a record coordinate (true of a
      broker read directly); the load then skips the shuffle that removes
      records landed twice.
    """

    floor_date_id: int = DEFAULT_FLOOR_DATE_ID
    as_of: _dt.date = DEFAULT_AS_OF
    staging_marker: str = "test"
    topic_prefix: str = "topic_game.com."
    records_unique: bool = False

    @classmethod
    def from_session(cls, spark) -> "LoadConfig":
        """Settings from the session options `starloom.floorDateId` and `starloom.asOf`."""
        floor = spark.conf.get(FLOOR_OPTION, None)
        as_of = spark.conf.get(AS_OF_OPTION, None)
        return cls(
            floor_date_id=int(floor) if floor else DEFAULT_FLOOR_DATE_ID,
            as_of=_dt.date.fromisoformat(as_of) if as_of else DEFAULT_AS_OF,
        )

    @classmethod
    def live(cls) -> "LoadConfig":
        """Settings of a live stream: trusted days end today."""
        return cls(as_of=_dt.date.today())

    @property
    def as_of_date_id(self) -> int:
        return self.as_of.year * 10000 + self.as_of.month * 100 + self.as_of.day
