"""Later jobs take the newest stored product of the present data, and compute it only if there is none."""

from seaclim.plans import delivery, register, stats

from .conftest import data_dir


def copied(spark, root, names=stats.COMPOSITE_INPUTS, **changed):
    for name in names:
        table = changed.get(name, spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet"))
        table.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


def test_delivery_finds_the_latest_composite_until_the_data_changes(spark, tmp_path, monkeypatch):
    root = copied(spark, str(tmp_path / "data"))
    runs = []
    write = stats.write_composite_daily
    monkeypatch.setattr(stats, "write_composite_daily", lambda *a, **k: runs.append(write(*a, **k)) or runs[-1])
    stats.composite_stats_daily(spark, root)
    stats.composite_stats_daily(spark, root)
    assert stats.stored_composite(spark, root) == runs[1] == stats.stored_composite(spark, root, "temp")
    assert delivery.deliver_month_files(spark, root).count() > 0 and len(runs) == 2
    corrected = spark.read.parquet(f"{data_dir('sf0.001')}/ocean_daily.parquet").filter("variable = 'temp'")
    copied(spark, root, ("ocean_daily",), ocean_daily=corrected)
    assert stats.stored_composite(spark, root, "temp") == runs[2] and len(runs) == 3
    stats.stored_composite(spark, root)                       # a run for one variable does not serve for all
    assert len(runs) == 4
    assert register.finished_runs(spark, root).count() == 4


def test_the_check_reports_a_changed_and_a_lost_cell(spark):
    from pyspark.sql import functions as F
    from seaclim.functions.missing import STATS
    from seaclim.operators.quality import cell_differences
    from seaclim.operators.reshape import phase_rows, to_wide

    rows = [(p, "temp", m, None, 0.0, float(x), *[float(x)] * 6, None) for p in ("alltime", "neutral", "la_nina", "el_nino")
            for m in (1, 2) for x in (1, 2, 3)]
    key = "phase string, variable string, month int, depth double, lat double, lon double, "
    composite = spark.createDataFrame(rows, key + ", ".join(f"{s} float" for s in STATS))
    final = phase_rows(to_wide(composite, "temp"), "temp")
    assert {tuple(r)[4:8] for r in cell_differences(composite, final).collect()} == {(3, 0, 0, 0)}
    here = (F.col("phase") == "neutral") & (F.col("month") == 2)
    broken = (composite.withColumn("std", F.when(here & (F.col("lon") == 1), F.col("std") + 0.5).otherwise(F.col("std")))
              .filter(~(here & (F.col("lon") == 3))))
    got = {(r.stat, r.n_cells, r.n_only_delivered, r.n_only_final, r.n_differ, r.max_abs_diff)
           for r in cell_differences(broken, final).filter(here).collect()}
    assert got == {(s, 3, 0, 1, int(s == "std"), None if s == STATS[-1] else 0.5 * (s == "std")) for s in STATS}
