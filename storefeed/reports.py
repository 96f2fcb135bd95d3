"""Registry of the jobs that return a DataFrame, keyed by CLI name."""

from storefeed.analytics import estimates, sales, stock
from storefeed.audits import dropped_facts, extract_values, feeds, master_data
from storefeed.delivery import history
from storefeed.exports import conformance
from storefeed.incremental import delta
from storefeed.models import categories, demand, elasticity, lost_sales, stockouts
from storefeed.plans import dimensions, extracts

REPORTS = {
    report.__name__: report
    for report in (
        extracts.sales_extract,
        extracts.inventory_extract,
        extracts.supplier_sales_extract,
        extracts.supplier_inventory_extract,
        extracts.extract_page,
        extracts.sales_extract_unique_barcode,
        extracts.inventory_extract_unique_barcode,
        dimensions.supplier_dimension,
        dimensions.supplier_name_cleanup,
        dimensions.product_master_collapse,
        dimensions.product_dimension,
        delta.sales_delta_export,
        delta.inventory_delta_export,
        conformance.untyped_column_inference,
        history.delivery_report,
        history.resend_list,
        history.delivery_failure_reasons,
        history.run_settings_check,
        history.missed_run_report,
        history.stale_period_report,
        history.superseded_files,
        dropped_facts.dropped_fact_audit,
        dropped_facts.orphan_key_worklist,
        extract_values.barcode_fanout_audit,
        extract_values.sales_reconciliation,
        extract_values.inventory_reconciliation,
        extract_values.sales_row_sources,
        extract_values.merged_label_audit,
        extract_values.pack_factor_audit,
        extract_values.extract_column_profile,
        feeds.branch_feed_check,
        feeds.late_arrival_profile,
        master_data.supplier_match_audit,
        master_data.supplier_group_suggestions,
        master_data.supplier_identity_clusters,
        master_data.product_code_clusters,
        sales.supplier_monthly_scorecard,
        sales.sales_hierarchy_rollup,
        sales.supplier_top_products,
        sales.product_abc_classes,
        stock.sales_stock_daily,
        stock.closing_stock,
        stock.days_of_cover,
        stock.stockout_spells,
        stock.implied_receipts,
        estimates.export_size_estimate,
        estimates.supplier_reach_estimate,
        estimates.balanced_read_bounds,
        estimates.unit_price_quantiles,
        demand.demand_forecast,
        categories.product_category_prediction,
        stockouts.stockout_risk,
        elasticity.price_elasticity,
        lost_sales.lost_sales_estimate,
    )
}
