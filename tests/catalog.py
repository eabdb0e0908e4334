"""The queries under test, by name, as the library exposes them."""

from __future__ import annotations

from adspark.plans import analyses, creatives, entities, extractions, facts, operations, performance, quality, reports
from adspark.streaming import loads

FACT_QUERIES = [
    "ad_report", "ad_report_actions", "ad_report_action_values", "ad_report_conversions",
    "ad_report_conversion_values", "device_report", "device_report_actions", "device_report_action_values",
    "device_report_conversions", "device_report_conversion_values", "region_report", "region_report_actions",
    "region_report_action_values", "region_report_conversions", "region_report_conversion_values",
    "monthly_campaign_report", "monthly_campaign_report_actions", "monthly_campaign_report_action_values",
    "daily_publisher_platform_account_report", "daily_publisher_platform_account_report_actions",
]
ENTITY_QUERIES = [
    "account_history", "campaign_history", "ad_set_history", "ad_history", "creative_history",
    "ad_image_history", "custom_conversions_history", "scd2_close_only",
]
ANALYSIS_QUERIES = [
    "campaign_performance", "account_campaign_totals", "monthly_trends", "campaign_efficiency", "action_summary",
    "top_action_per_campaign", "action_attribution", "action_trends", "campaign_action_mix", "value_summary",
    "top_value_types", "value_attribution", "value_trends", "campaign_revenue", "roas_by_window",
    "current_custom_conversions", "entity_change_history", "state_as_of", "version_changes",
    "image_creative_links", "join_breakdown_actions", "filter_tenant", "breakdown_kpis", "breakdown_attribution",
    "device_report_kpis_by_account", "region_conversion_summary",
]

OPERATION_QUERIES = [
    "assign_batches", "latest_batch", "batch_scope", "typed_projection", "explode_actions", "explode_pairs",
    "ad_stats", "campaign_stats", "pivot_actions", "join_hierarchy", "join_creative_images", "name_taxonomy",
    "rows_in_scope", "join_campaign_account", "current_rows",
]

PERFORMANCE_QUERIES = [
    "creative_version_performance", "hierarchy_gaps", "breakdown_reconciliation", "account_reach_overlap",
    "custom_conversion_performance", "monthly_audience_report", "report_ad_as_of",
]

QUERIES = {
    **{n: getattr(performance, n) for n in PERFORMANCE_QUERIES},
    **{n: getattr(facts, n) for n in FACT_QUERIES},
    **{n: getattr(entities, n) for n in ENTITY_QUERIES},
    **{n: getattr(analyses, f"{n}_query") for n in ANALYSIS_QUERIES},
    **{n: getattr(operations, f"{n}_query") for n in OPERATION_QUERIES},
    "landing_quality": quality.landing_quality,
    "restatement_lag": quality.restatement_lag,
    "extraction_batches": extractions.extraction_batches,
    "extraction_gaps": extractions.extraction_gaps_query,
    "latest_batch_load": facts.latest_batch_load,
    "creative_utm": creatives.creative_utm_query,
    "report_ad": reports.report_ad,
    "report_monthly_campaign": reports.report_monthly_campaign,
    "report_ad_incremental": reports.report_ad_incremental,
    "report_ad_refresh": reports.report_ad_refresh,
    "report_ad_creative": reports.report_ad_creative,
}

# Reference SQL of each query; the streaming loads end in their batch counterparts.
SQL_OF = {name: name for name in QUERIES}
STREAMS = {"stream_fact_load": (loads.stream_fact_load_query, "ad_report"),
           "stream_device_load": (loads.stream_device_load_query, "device_report"),
           "stream_entity_load": (loads.stream_entity_load_query, "custom_conversions_history")}
# Sinks write a table and read it back; the result equals the query they write.
SINKS = {"append_rows": (operations.append_rows_query, "typed_projection"),
         "replace_table": (operations.replace_table_query, "report_ad")}
