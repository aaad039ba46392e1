"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python."""

import contextlib
import io

import pytest

from tidewater.plans import inspections, requests, shop


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


BATCH_QUERIES = [
    shop.shop_order_histogram, shop.shop_category_share, shop.shop_country_avg_price,
    shop.shop_map_clusters, shop.shop_heatmap, shop.shop_country_choropleth,
    inspections.inspection_match, inspections.inspection_top_hits, inspections.inspection_upsert,
    requests.request_retention, requests.top_client_ips,
    
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_plan(spark, sf001, query):
    p = plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in p


def test_heavy_hitters_run_without_python(spark, sf001):
    p = plan(requests.approx_top_client_ips(spark, sf001))
    assert "Python" not in p and "Pandas" not in p


def test_range_filter_reaches_the_scan(spark, sf001):
    p = plan(shop.shop_orders_in_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in p
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp,taxful_total_price:double>" in p


def test_retention_age_limit_reaches_the_scan(spark, sf001):
    p = plan(requests.request_retention(spark, sf001))
    assert "GreaterThanOrEqual(ts" in p
    # every window is partitioned by the client (and chunk), never global
    for line in p.splitlines():
        if line.strip().startswith("+- Window") or line.strip().startswith("Window"):
            assert "ip#" in line.split("windowspecdefinition(")[1].split(",")[0]


def test_search_does_not_shuffle_the_corpus(spark, sf001):
    p = plan(inspections.inspection_match(spark, sf001))
    assert "Exchange" not in p
