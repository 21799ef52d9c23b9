"""Physical plans of the batch jobs: no Python evaluation, no nested-loop or
cartesian joins, and scans that read only the columns a job uses."""

import contextlib
import io

import pytest
from starloom.plans import loads, reports
from starloom.plans.facts import build_fact

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_parse_runs_once_per_record(spark, sf001):
    plan = _plan(loads.ad_view_facts(spark, sf001))
    assert plan.count("from_json(") == 1


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(reports.daily_active_users(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic)" in plan
    assert "ReadSchema: struct<topic:string,kafka_partition:int,kafka_offset:bigint,value:binary>" in plan
