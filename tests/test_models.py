import pandas as pd
import pytest

from gridframe.operators.reconcile import GENERATION_SOURCE_ORDER
from gridframe.plans import belgium as be
from gridframe.plans import demand as dm
from gridframe.plans import generation as gen
from tests import brute
from tests.oracle import assert_same_rows, duckdb_result

CASES = [
    (gen, "signed_generation", gen.SIGNED_GENERATION_SQL),
    (gen, "net_generation_by_fuel", gen.NET_GENERATION_BY_FUEL_SQL),
    (gen, "hourly_mean_generation", gen.HOURLY_MEAN_GENERATION_SQL),
    (gen, "daily_mean_generation_local", gen.DAILY_MEAN_GENERATION_LOCAL_SQL),
    (gen, "market_day_window", gen.MARKET_DAY_WINDOW_SQL),
    (gen, "select_renewable_series", gen.SELECT_RENEWABLE_SERIES_SQL),
    (gen, "read_generation_with_parameters", gen.READ_GENERATION_WITH_PARAMETERS_SQL),
    (gen, "resample_generation_calendar", gen.RESAMPLE_GENERATION_CALENDAR_SQL),
    (gen, "generation_contract_violations", gen.GENERATION_CONTRACT_VIOLATIONS_SQL),
    (gen, "export_generation_csv", gen.EXPORT_GENERATION_CSV_SQL),
    (be, "wind_summary", be.WIND_SUMMARY_SQL),
    (be, "stack_wind", be.STACK_WIND_SQL),
    (be, "solar_national", be.SOLAR_NATIONAL_SQL),
    (be, "map_fuel_codes", be.MAP_FUEL_CODES_SQL),
    (be, "pivot_fuels_realtime", be.PIVOT_FUELS_REALTIME_SQL),
    (be, "pivot_fuels_day_ahead", be.PIVOT_FUELS_DAY_AHEAD_SQL),
    (be, "duplicate_report", be.DUPLICATE_REPORT_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_model_matches_sql(spark, sf_mid, module, name, sql):
    assert_same_rows(getattr(module, name)(spark, sf_mid), duckdb_result(sf_mid, sql))


def test_ordered_generation_keeps_order(spark, sf_small):
    assert_same_rows(gen.ordered_generation(spark, sf_small), duckdb_result(sf_small, gen.ORDERED_GENERATION_SQL),
                     ordered=True)


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_model_matches_sql_on_odd_tables(spark, sf_odd, module, name, sql):
    assert_same_rows(getattr(module, name)(spark, sf_odd), duckdb_result(sf_odd, sql))


@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_aligned_generation_puts_four_sources_side_by_side(spark, request, scale):
    root = request.getfixturevalue(scale)
    want = pd.DataFrame(brute.aligned_generation(root), columns=brute.ALIGNED_COLUMNS, dtype=object)
    assert_same_rows(be.align_generation(spark, root), want)


@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_reconciled_generation_takes_the_first_source(spark, request, scale):
    root = request.getfixturevalue(scale)
    net = [(r["psr_type"], r["for_date"], r["generation_mw"])
           for r in gen.net_generation_by_fuel(spark, root).filter("bidding_zone = 'BE'").collect()]
    aligned = [tuple(r) for r in be.align_generation(spark, root).select(
        "psr_type", "for_date", "elia_rt_generation", "elia_da_generation", "elia_rt_wind", "elia_rt_solar").collect()]
    for job, fill in ((dm.reconcile_generation, False), (dm.reconcile_generation_fill_gaps, True)):
        want = brute.reconciled_generation(net, aligned, GENERATION_SOURCE_ORDER, fill)
        assert_same_rows(job(spark, root), pd.DataFrame(want, columns=brute.RECONCILED_GENERATION_COLUMNS, dtype=object))
