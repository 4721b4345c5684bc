"""Run one shoplens job from the command line.

    python -m shoplens rfm_segments /data/feeds --out /data/out/rfm --show 20
    python -m shoplens --list

The job reads the feeds in the given folder and either prints rows (``--show``) or
writes its result as Parquet (``--out``). ``--master`` and ``--checkpoint-dir`` set
up a session when none is provided by ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from shoplens.plans import analytics, clicks, live, load, shop

JOBS = {
    # sales and customer analytics
    "rfm_segments": analytics.rfm_segments,
    "segment_counts": analytics.segment_counts,
    "top_customers": analytics.top_customers,
    "market_basket": analytics.market_basket,
    "top_products": analytics.top_products,
    "sales_by_category": analytics.sales_by_category,
    "order_lines": analytics.order_lines,
    "stock_bands": analytics.stock_bands,
    "dashboard_kpis": analytics.dashboard_kpis,
    # load and refresh
    "ingest": load.ingest,
    "reingest": load.reingest,
    "ingest_demo": load.ingest_demo,
    "rebuild_store": load.rebuild_store,
    "refresh_analytics": load.refresh_analytics,
    "funnel_snapshot": load.funnel_snapshot,
    # customers, catalogue, orders, accounts, change feed, quality
    "head_sample": shop.head_sample,
    "normalize_customers": shop.normalize_customers,
    "resolve_customers": shop.resolve_customers,
    "normalize_products": shop.normalize_products,
    "search_products": shop.search_products,
    "lookup_products": shop.lookup_products,
    "page_products": shop.page_products,
    "list_categories": shop.list_categories,
    "normalize_orders": shop.normalize_orders,
    "normalize_order_items": shop.normalize_order_items,
    "allocate_lines": shop.allocate_lines,
    "validate_orders": shop.validate_orders,
    "price_orders": shop.price_orders,
    "place_orders": shop.place_orders,
    "deduct_inventory": shop.deduct_inventory,
    "order_events": shop.order_events,
    "order_detail": shop.order_detail,
    "recent_orders": shop.recent_orders,
    "apply_order_updates": shop.apply_order_updates,
    "audit_order_changes": shop.audit_order_changes,
    "audit_trail": shop.audit_trail,
    "cascade_delete": shop.cascade_delete,
    "validate_accounts": shop.validate_accounts,
    "register_accounts": shop.register_accounts,
    "promote_admin": shop.promote_admin,
    "customer_order_summary": shop.customer_order_summary,
    "claim_outbox": shop.claim_outbox,
    "check_constraints": shop.check_constraints,
    # clickstream, sessions and fraud
    "normalize_events": clicks.normalize_events,
    "validate_events": clicks.validate_events,
    "live_events": clicks.live_events,
    "seed_sessions": clicks.seed_sessions,
    "bucket_sessions": clicks.bucket_sessions,
    "flatten_sessions": clicks.flatten_sessions,
    "extend_session_buckets": clicks.extend_session_buckets,
    "expire_sessions": clicks.expire_sessions,
    "session_stats": clicks.session_stats,
    "funnel": clicks.funnel,
    "approx_funnel": clicks.approx_funnel,
    "cart_abandonment": clicks.cart_abandonment,
    "session_cart_products": clicks.session_cart_products,
    "lookup_session": clicks.lookup_session,
    "lookup_session_stats": clicks.lookup_session_stats,
    "cart_totals": clicks.cart_totals,
    "velocity_hits": clicks.velocity_hits,
    "flag_sessions": clicks.flag_sessions,
    "alert_records": clicks.alert_records,
    "recent_alerts": clicks.recent_alerts,
    # streaming
    "stream_session_buckets": live.stream_session_buckets,
    "stream_session_stats": live.stream_session_stats,
    "stream_velocity_hits": live.stream_velocity_hits,
    "stream_alerts": live.stream_alerts,
    "live_clickstream": live.live_clickstream,
    "stream_customer_summary": live.stream_customer_summary,
    "stream_audit_log": live.stream_audit_log,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("feeds_dir", nargs="?", help="folder holding the feed files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    parser.add_argument("--master", default=None, help="Spark master for a new session")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        for name, job in JOBS.items():
            print(f"{name:26s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.feeds_dir:
        parser.error("give a known job name and a feeds folder")

    from pyspark.sql import SparkSession

    from shoplens.session import build_session
    spark = SparkSession.getActiveSession()
    if spark is None:
        conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
        spark = build_session(args.master, f"shoplens-{args.job}", conf=conf)
    result = JOBS[args.job](spark, args.feeds_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
