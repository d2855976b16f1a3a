"""Physical plans: code lists broadcast, no cartesian products, filters reach the scan, Python only for archives."""

import contextlib
import io

import pytest

from gridframe.plans import belgium, exchanges, generation, ingest


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [exchanges.net_import_position, generation.net_generation_by_fuel,
                                 belgium.align_generation, generation.daily_mean_generation_local])
def test_code_lists_broadcast_and_no_cartesian(spark, sf_mid, job):
    plan = plan_of(job(spark, sf_mid))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_mid):
    plan = plan_of(generation.market_day_window(spark, sf_mid))
    assert "PushedFilters: [IsNotNull(for_date), GreaterThanOrEqual(for_date" in plan
    landed = plan_of(ingest.zone_load(spark, sf_mid))
    assert "StringStartsWith(path,entsoe/load/)" in landed
    assert "ReadSchema: struct<path:string,modification_time:timestamp,content:binary>" in landed
    assert "Python" not in landed
