"""Physical plans: one scan of the daily data for all phases, pushdown, no Python in the plans."""

from pyspark.sql import functions as F

from seaclim.operators import climatology as clim
from seaclim.plans import curate, layout, monthly, stats
from seaclim.sources.tables import Tables

from .conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_composite_scans_daily_data_once_and_runs_no_python(spark):
    root = data_dir("sf0.001")
    wide = clim.composite_wide(stats.phased_daily(spark, root), "obs_time")
    plan = plan_text(wide)
    assert plan.count("ocean_daily.parquet") == 1
    assert "Expand" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # the phase lookup is a broadcast, the only shuffles of daily rows are on the key and the cell
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_box_filter_reaches_the_scan(spark):
    df = monthly.box_select(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [" in plan and "lat" in plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def pushed_to_scan(df) -> str:
    """Filters of the last scan of gridded data in the plan."""
    setting = "spark.sql.maxMetadataStringLength"
    df.sparkSession.conf.set(setting, 100_000)
    text = plan_text(df)
    df.sparkSession.conf.unset(setting)
    scans = [line for line in text.split("\n") if "ocean_" in line and "PushedFilters" in line]
    return scans[-1].split("PushedFilters: [", 1)[1].split("ReadSchema", 1)[0]


def test_selections_filter_the_scan_before_rows_are_reduced(spark):
    root = data_dir("sf0.001")
    assert "LessThan(obs_time" in pushed_to_scan(curate.first_time_steps(spark, root, 30))
    assert "GreaterThanOrEqual(obs_time" in pushed_to_scan(curate.event_day_values(spark, root))
    assert "depth" in pushed_to_scan(monthly.depth_level_select(spark, root)).replace("IsNotNull(depth)", "")
    levels = pushed_to_scan(layout.time_major_rows(spark, root, "temp", 2, 9))
    assert "EqualTo(variable,temp)" in levels and "depth" in levels.replace("IsNotNull(depth)", "")


def test_projection_is_pruned_at_the_scan(spark):
    df = stats.monthly_mean_climatology(spark, data_dir("sf0.001"))
    schema = plan_text(df).split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "source_file" not in schema and "tile_id" not in schema


def test_quantiles_use_the_partially_aggregated_percentile(spark):
    root = data_dir("sf0.001")
    df = stats.monthly_quantiles(spark, root)
    plan = plan_text(df)
    # a partial aggregate below the shuffle and a final one above it
    assert plan.count("percentile(value") >= 2
    assert "Window" not in plan
    assert df.filter(F.col("median").isNotNull()).count() > 0


def test_composite_reads_and_reduces_daily_data_once(spark):
    root = data_dir("sf0.001")
    wide = clim.composite_wide_packed(stats.phased_daily(spark, root), "obs_time", Tables(spark, root).var_encoding)
    wide.collect()
    final = plan_text(wide).split("== Initial Plan ==")[0]
    assert final.count("ocean_daily.parquet") == 1
    assert "SortMergeJoin" not in final
    assert "BatchEvalPython" not in final and "ArrowEvalPython" not in final


def test_daily_rows_are_dealt_out_before_they_are_reduced(spark):
    plan = plan_text(stats.daily_current(spark, data_dir("sf0.001")))
    above_scan = plan[:plan.index("ocean_daily.parquet")]
    assert "Aggregate" not in above_scan[above_scan.rindex("Exchange hashpartitioning"):]


def test_current_values_and_composite_share_one_shuffle_of_the_daily_rows(spark):
    plan = plan_text(stats.composite_daily_wide(spark, data_dir("sf0.001")))
    # The other one gathers the twelve months of each cell.
    assert plan.count("Exchange hashpartitioning(variable") == 2


def test_depth_quantiles_reduce_the_daily_rows_once(spark):
    assert plan_text(stats.quantile_depth_mean(spark, data_dir("sf0.001"))).count("ocean_daily.parquet") == 1


def test_coarsened_layouts_sort_each_file_by_its_key(spark):
    both = layout.coarsened_two_layouts(spark, data_dir("sf0.001")).withColumn(
        "file", F.input_file_name()).toPandas()
    keys = {"space_major": ["month_time", "bj", "bi"], "time_major": ["tile_j", "tile_i", "bj", "bi", "month_time"]}
    both["tile_j"] = both["bj"] // layout.COARSE_TILE
    both["tile_i"] = both["bi"] // layout.COARSE_TILE
    for name, key in keys.items():
        part = both[both["layout"] == name]
        assert len(part) == len(both) / 2 and len(part) > 0
        assert (part["file"].str.len() > 0).all()
        for _, rows in part.groupby("file", sort=False):
            ordered = rows.sort_values(key, kind="stable")
            assert list(rows.index) == list(ordered.index), name




def test_rows_of_repeated_keys_are_found_without_sorting_the_table(spark):
    assert "ShuffledHashJoin" in plan_text(curate.duplicate_key_check(spark, data_dir("sf0.001")))
