"""Every query with a DuckDB statement gives the statement's rows, on clean and on odd tables.

The odd tables hold NULLs, NaNs, repeated rows and repeated keys.
"""

import pytest

from seaclim.plans import catalog, curate, delivery, layout, monthly, phases, stats
from seaclim.streaming import ingest, monthly_means

from .compare import diff
from .conftest import data_dir, duck

PAIRS = {
    "composite_stats_daily": (stats.composite_stats_daily, stats.COMPOSITE_STATS_DAILY_SQL),
    "composite_stats_monthly": (stats.composite_stats_monthly, stats.COMPOSITE_STATS_MONTHLY_SQL),
    "monthly_base_stats": (stats.monthly_base_stats, stats.MONTHLY_BASE_STATS_SQL),
    "monthly_quantiles": (stats.monthly_quantiles, stats.MONTHLY_QUANTILES_SQL),
    "monthly_mean_climatology": (stats.monthly_mean_climatology, stats.MONTHLY_MEAN_CLIMATOLOGY_SQL),
    "all_time_cell_stats": (stats.all_time_cell_stats, stats.ALL_TIME_CELL_STATS_SQL),
    "time_of_extremes": (stats.time_of_extremes, stats.TIME_OF_EXTREMES_SQL),
    "quantile_depth_mean": (stats.quantile_depth_mean, stats.QUANTILE_DEPTH_MEAN_SQL),
    "subarea_min_max_strict": (stats.subarea_min_max_strict, stats.SUBAREA_MIN_MAX_STRICT_SQL),
    "cell_depth_time_mean": (stats.cell_depth_time_mean, stats.CELL_DEPTH_TIME_MEAN_SQL),
    "composite_mean_difference": (stats.composite_mean_difference, stats.COMPOSITE_MEAN_DIFFERENCE_SQL),
    "phase_stat_difference": (stats.phase_stat_difference, stats.PHASE_STAT_DIFFERENCE_SQL),
    "monthly_vs_daily_climatology": (stats.monthly_vs_daily_climatology,
                                     stats.MONTHLY_VS_DAILY_CLIMATOLOGY_SQL),
    "decode_daily_values": (curate.decode_daily_values, curate.DECODE_DAILY_VALUES_SQL),
    "daily_current_values": (curate.daily_current_values, curate.DAILY_CURRENT_VALUES_SQL),
    "stream_ingest_daily": (ingest.stream_ingest_daily, curate.DAILY_CURRENT_VALUES_SQL),
    "stream_monthly_means": (monthly_means.stream_monthly_means, monthly_means.STREAM_MONTHLY_MEANS_SQL),
    "duplicate_key_check": (curate.duplicate_key_check, curate.DUPLICATE_KEY_CHECK_SQL),
    "missing_count": (curate.missing_count, curate.MISSING_COUNT_SQL),
    "period_length_check": (curate.period_length_check, curate.PERIOD_LENGTH_CHECK_SQL),
    "value_range_check": (curate.value_range_check, curate.VALUE_RANGE_CHECK_SQL),
    "first_time_steps": (curate.first_time_steps, curate.FIRST_TIME_STEPS_SQL),
    "event_day_values": (curate.event_day_values, curate.EVENT_DAY_VALUES_SQL),
    "enso_phase_months": (phases.enso_phase_months, phases.ENSO_PHASE_MONTHS_SQL),
    "enso_event_runs": (phases.enso_event_runs, phases.ENSO_EVENT_RUNS_SQL),
    "enso_phase_totals": (phases.enso_phase_totals, phases.ENSO_PHASE_TOTALS_SQL),
    "daily_phase_calendar": (phases.daily_phase_calendar, phases.DAILY_PHASE_CALENDAR_SQL),
    "phase_sample_counts": (phases.phase_sample_counts, phases.PHASE_SAMPLE_COUNTS_SQL),
    "cell_max_over_depth_month": (stats.cell_max_over_depth_month, stats.CELL_MAX_OVER_DEPTH_MONTH_SQL),
    "composite_run_selection": (stats.composite_run_selection, stats.COMPOSITE_RUN_SELECTION_SQL),
    "enso_event_heatmap": (phases.enso_event_heatmap, phases.ENSO_EVENT_HEATMAP_SQL),
    "phase_partition_check": (phases.phase_partition_check, phases.PHASE_PARTITION_CHECK_SQL),
    "monthly_anomaly": (monthly.monthly_anomaly, monthly.MONTHLY_ANOMALY_SQL),
    "phase_anomaly": (monthly.phase_anomaly, monthly.PHASE_ANOMALY_SQL),
    "nino34_box_series": (monthly.nino34_box_series, monthly.NINO34_BOX_SERIES_SQL),
    "nino34_heatmap": (monthly.nino34_heatmap, monthly.NINO34_HEATMAP_SQL),
    "region_cells": (monthly.region_cells, monthly.REGION_CELLS_SQL),
    "region_weighted_mean": (monthly.region_weighted_mean, monthly.REGION_WEIGHTED_MEAN_SQL),
    "region_depth_max": (monthly.region_depth_max, monthly.REGION_DEPTH_MAX_SQL),
    "zonal_mean_at_latitude": (monthly.zonal_mean_at_latitude, monthly.ZONAL_MEAN_AT_LATITUDE_SQL),
    "nearest_point_series": (monthly.nearest_point_series, monthly.NEAREST_POINT_SERIES_SQL),
    "select_variables": (monthly.select_variables, monthly.SELECT_VARIABLES_SQL),
    "depth_level_select": (monthly.depth_level_select, monthly.DEPTH_LEVEL_SELECT_SQL),
    "box_select": (monthly.box_select, monthly.BOX_SELECT_SQL),
    "strided_decimation": (monthly.strided_decimation, monthly.STRIDED_DECIMATION_SQL),
    "temp_salt_pairs": (monthly.temp_salt_pairs, monthly.TEMP_SALT_PAIRS_SQL),
    "current_speed": (monthly.current_speed, monthly.CURRENT_SPEED_SQL),
    "block_mean_time": (monthly.block_mean_time, monthly.BLOCK_MEAN_TIME_SQL),
    "block_mean_space": (monthly.block_mean_space, monthly.BLOCK_MEAN_SPACE_SQL),
    "interp_linear": (monthly.interp_linear, monthly.INTERP_LINEAR_SQL),
    "ingest_reconciliation": (catalog.ingest_reconciliation, catalog.INGEST_RECONCILIATION_SQL),
    "composite_stats_grouping_sets": (stats.composite_stats_grouping_sets, stats.COMPOSITE_STATS_DAILY_SQL),
    "combine_latest_runs": (stats.combine_latest_runs, stats.COMBINE_LATEST_RUNS_SQL),
    "products_to_rerun": (stats.products_to_rerun, stats.PRODUCTS_TO_RERUN_SQL),
    "delivered_vs_final_check": (delivery.delivered_vs_final_check, delivery.DELIVERED_VS_FINAL_CHECK_SQL),
    "catalog_search": (catalog.catalog_search, catalog.CATALOG_SEARCH_SQL),
    "catalog_unique_values": (catalog.catalog_unique_values, catalog.CATALOG_UNIQUE_VALUES_SQL),
    "catalog_latest_listing": (catalog.catalog_latest_listing, catalog.CATALOG_LATEST_LISTING_SQL),
    "catalog_hit_rows": (catalog.catalog_hit_rows, catalog.CATALOG_HIT_ROWS_SQL),
    "file_period_from_name": (catalog.file_period_from_name, catalog.FILE_PERIOD_FROM_NAME_SQL),
    "path_discovery": (catalog.path_discovery, catalog.PATH_DISCOVERY_SQL),
    "source_path_csv": (catalog.source_path_csv, catalog.SOURCE_PATH_CSV_SQL),
    "coarsened_two_layouts": (layout.coarsened_two_layouts, layout.COARSENED_TWO_LAYOUTS_SQL),
    "base_store_float32": (layout.base_store_float32, layout.BASE_STORE_FLOAT32_SQL),
    "relayout_time_major": (layout.relayout_time_major, layout.RELAYOUT_TIME_MAJOR_SQL),
    "relayout_resume_levels": (layout.relayout_resume_levels, layout.RELAYOUT_TIME_MAJOR_SQL),
    "compressed_rewrite": (delivery.compressed_rewrite, delivery.COMPRESSED_REWRITE_SQL),
    "stat_order_check": (delivery.stat_order_check, delivery.STAT_ORDER_CHECK_SQL),
    "phase_identity_check": (delivery.phase_identity_check, delivery.PHASE_IDENTITY_CHECK_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, folder, name):
    fn, sql = PAIRS[name]
    root = data_dir(folder)
    got = fn(spark, root).toPandas()
    want = duck(root).execute(sql).df()
    problem = diff(got, want, rel=1e-9, abs_=1e-9)
    assert problem is None, f"{name} on {folder}: {problem}"


@pytest.mark.parametrize("name", ["composite_stats_daily", "composite_stats_monthly", "daily_current_values",
                                  "monthly_anomaly", "region_weighted_mean"])
def test_headline_queries_at_larger_scale(spark, name):
    fn, sql = PAIRS[name]
    root = data_dir("sf0.01")
    problem = diff(fn(spark, root).toPandas(), duck(root).execute(sql).df(), rel=1e-9, abs_=1e-9)
    assert problem is None, f"{name}: {problem}"
