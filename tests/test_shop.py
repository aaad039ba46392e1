import pytest

from oracle import compare, duck
from tidewater.plans import shop

CASES = [
    (shop.shop_order_histogram, shop.SHOP_ORDER_HISTOGRAM_SQL),
    (shop.shop_category_share, shop.SHOP_CATEGORY_SHARE_SQL),
    (shop.shop_country_avg_price, shop.SHOP_COUNTRY_AVG_PRICE_SQL),
    (shop.shop_map_clusters, shop.SHOP_MAP_CLUSTERS_SQL),
    (shop.shop_heatmap, shop.SHOP_HEATMAP_SQL),
    (shop.shop_country_choropleth, shop.SHOP_COUNTRY_CHOROPLETH_SQL),
    (shop.shop_orders_in_range, shop.SHOP_ORDERS_IN_RANGE_SQL),
    (shop.shop_orders_in_viewport, shop.SHOP_ORDERS_IN_VIEWPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shop_query_matches_sql(spark, sf001, query, sql):
    compare(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_shop_query_on_odd_rows(spark, odd, query, sql):
    compare(query(spark, odd), duck(odd), sql)


def test_dashboard_has_all_panels(spark, sf001):
    panels = {r["panel"] for r in shop.shop_dashboard(spark, sf001).select("panel").distinct().collect()}
    assert panels == {"order_histogram", "category_share", "country_avg_price", "map_clusters"}
