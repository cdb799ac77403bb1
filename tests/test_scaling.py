"""Test the physical plan properties that jobs need to scale to much larger inputs."""

from __future__ import annotations

import re

import pytest

from daybook.catalog import discover_queries
from daybook.feeds import OPS_EVENTS, SALES
from daybook.sources.stages import Received
from tests.helpers import get_physical_plan

UNSCALABLE_PLAN_PATTERNS = [
    "SinglePartition",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
]


@pytest.mark.parametrize("feed", [SALES, OPS_EVENTS], ids=lambda feed: feed.source)
def test_partial_deduplication_runs_before_first_shuffle(spark, sample_dir, feed):
    plan = get_physical_plan(Received(spark, sample_dir).clean(feed))

    assert re.search("WindowGroupLimit .* Partial", plan.rpartition("Exchange")[2])


def test_lateness_report_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(discover_queries()["lateness_report"](spark, sample_dir))

    read_schemas = set(re.findall("ReadSchema: (.*)", plan))
    assert read_schemas == {"struct<date:string,ingestion_date:string>"}


def test_metric_inventory_plan_has_no_expand_node(spark, sample_dir):
    assert "Expand" not in get_physical_plan(
        discover_queries()["metric_inventory"](spark, sample_dir)
    )


def test_query_does_not_modify_session_config(spark, awkward_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    original_conf = session.conf.getAll

    discover_queries()["lateness_report"](session, awkward_dir).collect()

    assert session.conf.getAll == original_conf
