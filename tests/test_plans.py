"""Plan checks: batch plans keep work in the JVM and never window over one partition."""

import pytest

from shoplens.plans import analytics, clicks, shop

JOBS = [analytics.market_basket, analytics.top_products, analytics.sales_by_category,
        analytics.stock_bands, clicks.normalize_events, clicks.session_stats, clicks.funnel,
        clicks.cart_abandonment, clicks.session_cart_products, clicks.velocity_hits,
        clicks.bucket_sessions, clicks.cart_totals, shop.validate_orders, shop.price_orders,
        shop.apply_order_updates, shop.audit_order_changes, shop.check_constraints,
        shop.normalize_customers, shop.normalize_products, shop.customer_order_summary]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_row_udf_and_no_single_partition_window(spark, feeds_small, job):
    text = plan_text(job(spark, feeds_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    lines = [line.strip(" +-:") for line in text.splitlines()]
    for above, below in zip(lines, lines[1:]):
        if below.startswith("Exchange SinglePartition"):
            assert not above.startswith("Window"), text


def test_rfm_never_ranks_in_one_partition(spark, feeds_small):
    text = plan_text(analytics.rfm_segments(spark, feeds_small))
    lines = [line.strip(" +-:") for line in text.splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Window") and "_rank" in line:
            assert not any(x.startswith("Exchange SinglePartition") for x in lines[i + 1:i + 3]), text


def test_scans_read_only_needed_columns(spark, feeds_small):
    text = plan_text(clicks.funnel(spark, feeds_small))
    click_scan = [line for line in text.splitlines() if "click_feed" in line and "ReadSchema" in line]
    assert click_scan
    for line in click_scan:
        schema = line.split("ReadSchema:")[1]
        assert "session_id" in schema and "product_id" not in schema and "received_at" not in schema
    pushed = plan_text(clicks.lookup_session_stats(spark, feeds_small))
    assert "EqualTo(session_id,sess-bot-0001)" in pushed


@pytest.mark.parametrize("job", [clicks.normalize_events, clicks.live_events], ids=lambda j: j.__name__)
def test_events_are_shuffled_once_for_owners_and_repeats(spark, feeds_small, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffles = [line for line in plan_text(job(spark, feeds_small)).splitlines() if "Exchange hashpartitioning" in line]
        assert len(shuffles) == 2, shuffles  # the clicks and the session owners
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_orders_are_traced_over_events_that_are_cleaned_once(spark, feeds_small):
    assert "click_feed" not in plan_text(analytics.attribute_orders(spark, feeds_small))


def test_merged_events_are_not_linked_again_to_be_skipped(spark, feeds_small):
    text = plan_text(clicks.extend_session_buckets(spark, feeds_small))
    # Twice for the owners of stored events, once each for those of new ones and for empty buckets.
    assert sum("FileScan" in line and "session_feed" in line for line in text.splitlines()) == 4
