"""Each job against its expected-result SQL in DuckDB, on the small and the odd feeds."""

import pytest

from shoplens.plans import analytics, expected_sql as ref
from shoplens.plans import clicks, live, load, shop
from tests.compare import assert_same, duck

CASES = {
    "rfm_segments": (analytics.rfm_segments, ref.RFM_SEGMENTS_SQL),
    "segment_counts": (analytics.segment_counts, ref.SEGMENT_COUNTS_SQL),
    "top_customers": (analytics.top_customers, ref.TOP_CUSTOMERS_SQL),
    "normalize_customers": (shop.normalize_customers, ref.NORMALIZE_CUSTOMERS_SQL),
    "resolve_customers": (shop.resolve_customers, ref.RESOLVE_CUSTOMERS_SQL),
    "normalize_products": (shop.normalize_products, ref.NORMALIZE_PRODUCTS_SQL),
    "normalize_orders": (shop.normalize_orders, ref.NORMALIZE_ORDERS_SQL),
    "normalize_order_items": (shop.normalize_order_items, ref.NORMALIZE_ORDER_ITEMS_SQL),
    "head_sample": (shop.head_sample, ref.HEAD_SAMPLE_SQL),
    "allocate_lines": (shop.allocate_lines, ref.ALLOCATE_LINES_SQL),
    "stock_bands": (analytics.stock_bands, ref.STOCK_BANDS_SQL),
    "market_basket": (analytics.market_basket, ref.MARKET_BASKET_SQL),
    "top_products": (analytics.top_products, ref.TOP_PRODUCTS_SQL),
    "sales_by_category": (analytics.sales_by_category, ref.SALES_BY_CATEGORY_SQL),
    "order_lines": (analytics.order_lines, ref.ORDER_LINES_SQL),
    "normalize_events": (clicks.normalize_events, ref.NORMALIZE_EVENTS_SQL),
    "validate_events": (clicks.validate_events, ref.VALIDATE_EVENTS_SQL),
    "live_events": (clicks.live_events, ref.LIVE_EVENTS_SQL),
    "session_stats": (clicks.session_stats, ref.SESSION_STATS_SQL),
    "lookup_session_stats": (clicks.lookup_session_stats, ref.LOOKUP_SESSION_STATS_SQL),
    "funnel": (clicks.funnel, ref.FUNNEL_SQL),
    "cart_abandonment": (clicks.cart_abandonment, ref.CART_ABANDONMENT_SQL),
    "session_cart_products": (clicks.session_cart_products, ref.SESSION_CART_PRODUCTS_SQL),
    "velocity_hits": (clicks.velocity_hits, ref.VELOCITY_HITS_SQL),
    "alert_records": (clicks.alert_records, ref.ALERT_RECORDS_SQL),
    "recent_alerts": (clicks.recent_alerts, ref.RECENT_ALERTS_SQL),
    "bucket_sessions": (clicks.bucket_sessions, ref.BUCKET_SESSIONS_SQL),
    "seed_sessions": (clicks.seed_sessions, ref.SEED_SESSIONS_SQL),
    "flatten_sessions": (clicks.flatten_sessions, ref.FLATTEN_SESSIONS_SQL),
    "expire_sessions": (clicks.expire_sessions, ref.EXPIRE_SESSIONS_SQL),
    "lookup_session": (clicks.lookup_session, ref.LOOKUP_SESSION_SQL),
    "flag_sessions": (clicks.flag_sessions, ref.FLAG_SESSIONS_SQL),
    "cart_totals": (clicks.cart_totals, ref.CART_TOTALS_SQL),
    "validate_orders": (shop.validate_orders, ref.VALIDATE_ORDERS_SQL),
    "price_orders": (shop.price_orders, ref.PRICE_ORDERS_SQL),
    "recent_orders": (shop.recent_orders, ref.RECENT_ORDERS_SQL),
    "apply_order_updates": (shop.apply_order_updates, ref.APPLY_ORDER_UPDATES_SQL),
    "audit_order_changes": (shop.audit_order_changes, ref.AUDIT_ORDER_CHANGES_SQL),
    "audit_trail": (shop.audit_trail, ref.AUDIT_TRAIL_SQL),
    "customer_order_summary": (shop.customer_order_summary, ref.CUSTOMER_ORDER_SUMMARY_SQL),
    "claim_outbox": (shop.claim_outbox, ref.CLAIM_OUTBOX_SQL),
    "check_constraints": (shop.check_constraints, ref.CHECK_CONSTRAINTS_SQL),
    "search_products": (shop.search_products, ref.SEARCH_PRODUCTS_SQL),
    "lookup_products": (shop.lookup_products, ref.LOOKUP_PRODUCTS_SQL),
    "page_products": (shop.page_products, ref.PAGE_PRODUCTS_SQL),
    "list_categories": (shop.list_categories, ref.LIST_CATEGORIES_SQL),
    "ingest": (load.ingest, ref.INGEST_SQL),
    "reingest": (load.reingest, ref.REINGEST_SQL),
    "ingest_demo": (load.ingest_demo, ref.INGEST_DEMO_SQL),
    "rebuild_store": (load.rebuild_store, ref.REBUILD_STORE_SQL),
    "refresh_analytics": (load.refresh_analytics, ref.REFRESH_ANALYTICS_SQL),
    "funnel_snapshot": (load.funnel_snapshot, ref.FUNNEL_SNAPSHOT_SQL),
    "dashboard_kpis": (analytics.dashboard_kpis, ref.DASHBOARD_KPIS_SQL),
    "order_detail": (shop.order_detail, ref.ORDER_DETAIL_SQL),
    "cascade_delete": (shop.cascade_delete, ref.CASCADE_DELETE_SQL),
    "extend_session_buckets": (clicks.extend_session_buckets, ref.EXTEND_SESSION_BUCKETS_SQL),
    "stream_session_buckets": (live.stream_session_buckets, ref.STREAM_SESSION_BUCKETS_SQL),
    "stream_session_stats": (live.stream_session_stats, ref.STREAM_SESSION_STATS_SQL),
    "stream_velocity_hits": (live.stream_velocity_hits, ref.STREAM_VELOCITY_HITS_SQL),
    "stream_alerts": (live.stream_alerts, ref.STREAM_ALERTS_SQL),
    "live_clickstream": (live.live_clickstream, ref.LIVE_CLICKSTREAM_SQL),
    "stream_customer_summary": (live.stream_customer_summary, ref.STREAM_CUSTOMER_SUMMARY_SQL),
    "stream_audit_log": (live.stream_audit_log, ref.STREAM_AUDIT_LOG_SQL),
    "place_orders": (shop.place_orders, ref.PLACE_ORDERS_SQL),
    "deduct_inventory": (shop.deduct_inventory, ref.DEDUCT_INVENTORY_SQL),
    "validate_accounts": (shop.validate_accounts, ref.VALIDATE_ACCOUNTS_SQL),
    "register_accounts": (shop.register_accounts, ref.REGISTER_ACCOUNTS_SQL),
    "promote_admin": (shop.promote_admin, ref.PROMOTE_ADMIN_SQL),
    "product_performance": (analytics.product_performance, ref.PRODUCT_PERFORMANCE_SQL),
    "customer_profile": (analytics.customer_profile, ref.CUSTOMER_PROFILE_SQL),
    "recommend_products": (analytics.recommend_products, ref.RECOMMEND_PRODUCTS_SQL),
    "attribute_orders": (analytics.attribute_orders, ref.ATTRIBUTE_ORDERS_SQL),
    "cart_reminders": (analytics.cart_reminders, ref.CART_REMINDERS_SQL),
    "order_events": (shop.order_events, ref.ORDER_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("feeds", ["feeds_small", "feeds_odd"])
def test_matches_expected_sql(spark, request, feeds, name):
    feeds_dir = request.getfixturevalue(feeds)
    job, sql = CASES[name]
    assert_same(job(spark, feeds_dir), duck(feeds_dir), sql, name)
