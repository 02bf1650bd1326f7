"""Registry of built-in queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write also take an ``output`` directory, which defaults to a new directory in the shared workspace.
"""

from martwright.plans.deals.catch_up import monthly_mart_catch_up
from martwright.plans.deals.compaction import raw_deals_compaction
from martwright.plans.deals.enrichment import enriched_deals
from martwright.plans.deals.incremental import (
    monthly_mart_changed_months,
    monthly_mart_incremental,
)
from martwright.plans.deals.job import deal_elt_run
from martwright.plans.deals.mart_checks import monthly_mart_drift, monthly_reconcile
from martwright.plans.deals.marts import monthly_mart, sales_mart
from martwright.plans.deals.merge import deal_merge_load
from martwright.plans.deals.snapshot import (
    deal_snapshot,
    snapshot_changes,
    snapshot_profile,
)
from martwright.plans.deals.staging import stg_deals
from martwright.plans.history.point_in_time import (
    deals_as_of,
    forecast_backtest,
    open_value_by_month,
    open_value_waterfall,
)
from martwright.plans.history.stages import (
    stage_durations,
    stage_funnel,
    stage_transitions,
    stage_win_chance,
)
from martwright.plans.history.versions import (
    close_date_slippage,
    deal_field_changes,
    deal_history,
)
from martwright.plans.monitoring.freshness import freshness_gaps, source_freshness
from martwright.plans.monitoring.run_log import (
    load_audit,
    run_log_health,
    run_log_outages,
    run_log_report,
)
from martwright.plans.predictions.categories import product_category_model
from martwright.plans.predictions.deal_models import (
    deal_amount_model,
    deal_cycle_model,
    deal_win_model,
)
from martwright.plans.predictions.forecast import won_value_forecast
from martwright.plans.predictions.name_matching import company_name_matching
from martwright.plans.predictions.segments import company_segments
from martwright.plans.products.catalog import catalog_mart, catalog_reconcile
from martwright.plans.products.comparison import source_comparison
from martwright.plans.products.ingest import product_ingest, product_ingest_log
from martwright.plans.products.job import product_elt_resume, product_elt_run
from martwright.plans.products.merge import product_merge_load
from martwright.plans.products.payload_files import read_payload_files
from martwright.plans.products.reports import (
    category_ranking,
    price_spikes,
    product_price_history,
    top_products_per_category,
)
from martwright.plans.products.responses import response_validation, source_fallback
from martwright.plans.products.schema_detection import (
    payload_field_profile,
    raw_schema_detection,
)
from martwright.plans.products.staging import stg_products
from martwright.plans.quality.deal_checks import (
    deal_consistency_checks,
    deleted_deals,
    duplicate_deals,
    late_row_overrides,
)
from martwright.plans.quality.gate import build_gate
from martwright.plans.quality.model_tests import (
    check_not_null,
    deal_model_tests,
    product_model_tests,
)
from martwright.plans.quality.profiles import (
    approx_active_deals,
    approx_column_profile,
    approx_hot_keys,
    raw_product_profile,
)
from martwright.plans.quality.raw_checks import (
    cast_audit,
    check_accepted_values,
    check_unique,
    properties_key_drift,
)
from martwright.plans.sales.associations import account_groups, deal_associations
from martwright.plans.sales.breakdowns import (
    amount_bucket_summary,
    approx_amount_quantiles,
    deal_stage_mapping,
    sales_overview,
    sales_rollup,
    source_attribution,
)
from martwright.plans.sales.companies import company_summary
from martwright.plans.sales.dimension import company_dimension
from martwright.plans.sales.owners import (
    deal_assignments,
    neglected_open_deals,
    owner_leaderboard,
)
from martwright.plans.sales.trends import cohort_win_curve, monthly_trend
from martwright.streaming.deals import (
    stream_deal_history,
    stream_latest_deals,
    stream_monthly_mart,
)
from martwright.streaming.late_extracts import stream_late_extracts
from martwright.streaming.monitoring import stream_extract_volume, stream_run_alerts
from martwright.streaming.products import stream_catalog_mart, stream_product_ingest

QUERIES_BY_SUBJECT = {
    "Product flow": [
        product_elt_run,
        product_elt_resume,
        response_validation,
        source_fallback,
        source_comparison,
        read_payload_files,
        product_ingest,
        product_ingest_log,
        raw_schema_detection,
        payload_field_profile,
        stg_products,
        product_merge_load,
        catalog_mart,
        catalog_reconcile,
    ],
    "Catalog reports": [
        category_ranking,
        top_products_per_category,
        product_price_history,
        price_spikes,
    ],
    "Deal flow": [
        deal_elt_run,
        stg_deals,
        enriched_deals,
        sales_mart,
        monthly_mart,
        monthly_mart_incremental,
        monthly_mart_changed_months,
        monthly_mart_catch_up,
        monthly_mart_drift,
        monthly_reconcile,
        deal_merge_load,
        deal_snapshot,
        snapshot_changes,
        snapshot_profile,
        raw_deals_compaction,
    ],
    "Data quality": [
        build_gate,
        product_model_tests,
        deal_model_tests,
        check_not_null,
        check_unique,
        check_accepted_values,
        cast_audit,
        properties_key_drift,
        deal_consistency_checks,
        late_row_overrides,
        duplicate_deals,
        deleted_deals,
        raw_product_profile,
        approx_column_profile,
        approx_hot_keys,
        approx_active_deals,
    ],
    "Monitoring": [
        source_freshness,
        freshness_gaps,
        run_log_report,
        run_log_health,
        run_log_outages,
        load_audit,
    ],
    "Deal history": [
        deal_history,
        deal_field_changes,
        close_date_slippage,
        deals_as_of,
        open_value_by_month,
        open_value_waterfall,
        forecast_backtest,
        stage_transitions,
        stage_durations,
        stage_funnel,
        stage_win_chance,
    ],
    "Sales reports": [
        sales_overview,
        sales_rollup,
        monthly_trend,
        cohort_win_curve,
        amount_bucket_summary,
        approx_amount_quantiles,
        source_attribution,
        deal_stage_mapping,
        owner_leaderboard,
        neglected_open_deals,
        deal_assignments,
        deal_associations,
        account_groups,
        company_dimension,
        company_summary,
    ],
    "Predictions": [
        deal_win_model,
        deal_cycle_model,
        deal_amount_model,
        product_category_model,
        won_value_forecast,
        company_name_matching,
        company_segments,
    ],
    "Streams": [
        stream_latest_deals,
        stream_monthly_mart,
        stream_deal_history,
        stream_late_extracts,
        stream_extract_volume,
        stream_product_ingest,
        stream_catalog_mart,
        stream_run_alerts,
    ],
}

QUERIES = {
    query.__name__: query
    for queries in QUERIES_BY_SUBJECT.values()
    for query in queries
}
