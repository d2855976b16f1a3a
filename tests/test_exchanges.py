"""Exchange models against plain-Python readings of the same tables."""

import pandas as pd
import pytest

from gridframe.plans import exchanges as ex
from gridframe.plans import market
from tests import brute
from tests.oracle import assert_same_rows, duckdb_result

NET = ["flow_type", "bidding_zone_from", "bidding_zone_to", "for_date", "value"]
CASES = [
    ("net_exchanges_physical", lambda root: brute.net_exchanges(root, "physical_flow"), NET),
    ("net_exchanges_da_comex", lambda root: brute.net_exchanges(root, "da_comex"), NET),
    ("net_exchanges_da_total_comex", lambda root: brute.net_exchanges(root, "da_total_comex"), NET),
    ("transmission_history", lambda root: [r for feed in ex.FEEDS for r in brute.net_exchanges(root, feed)], NET),
    ("be_border_flows", brute.belgian_border_flows, NET[1:]),
    ("reconciled_flows", brute.reconciled_flows, [*NET[1:4], "entsoe", "elia", "value", "data_source"]),
    ("net_import_position", lambda root: brute.positions(
        [(r[0], r[2], r[5]) for r in brute.reconciled_flows(root)]), ["bidding_zone_from", "for_date", "value"]),
]


@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
@pytest.mark.parametrize("name,reading,columns", CASES, ids=[c[0] for c in CASES])
def test_exchange_models_match_python(spark, request, scale, name, reading, columns):
    root = request.getfixturevalue(scale)
    assert_same_rows(getattr(ex, name)(spark, root), pd.DataFrame(reading(root), columns=columns, dtype=object))


@pytest.mark.parametrize("scale", ["sf_mid", "sf_odd"])
def test_named_flows_match_sql(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert_same_rows(ex.name_flow_endpoints(spark, root), duckdb_result(root, ex.NAME_FLOW_ENDPOINTS_SQL))


def test_scheduled_positions_match_python(spark, sf_mid):
    want = brute.positions([(r[1], r[3], r[4]) for r in brute.net_exchanges(sf_mid, "da_comex")])
    assert_same_rows(market.scheduled_exchanges_positions(spark, sf_mid),
                     pd.DataFrame(want, columns=["bidding_zone_from", "for_date", "value"], dtype=object))
