"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each query's SQL sits in `<query name>.sql` beside this module, over the
source tables registered as views under their own names.  Tests run it and
compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent

# Queries with reference SQL.
ORACLE_QUERIES = [
    "topic_routing",
    "client_resend_report",
    "late_arrival_report",
    "daily_active_users",
    "time_of_day_dimension",
    "calendar_dimension",
    "event_type_dimension",
    "platform_dimension",
    "batch_census",
    "session_summary",
    "offer_funnel",
]


def reference_sql(name: str) -> str:
    """The reference SQL text of one query."""
    return (_HERE / f"{name}.sql").read_text()
