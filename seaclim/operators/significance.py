"""Where events differ from neutral months, with p-values corrected for the number of tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seaclim.functions.student import two_sided_p
from seaclim.functions.timeutil import utc_month

GROUP = ["variable", "month", "depth", "lat", "lon"]


def event_differences(values: DataFrame, time_col: str = "month_time") -> DataFrame:
    """Welch's t-test of the values in warm and cold months against those in neutral ones, per cell and calendar month.

    ``values`` has ``phase`` and ``value``; missing values don't count. Groups with fewer than two values on
    either side, or in which neither side varies, can't be tested and are left out.
    """
    sides = (values.filter(F.col("value").isNotNull()).withColumn("month", utc_month(time_col).cast("int"))
             .groupBy(*GROUP).agg(*(f(F.when(F.col("phase") == phase, F.col("value"))).alias(f"{phase}_{name}")
                                    for phase in ("el_nino", "la_nina", "neutral")
                                    for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_samp), ("min", F.min), ("max", F.max)))))

    def side(phase: str):
        return F.struct(F.lit(phase).alias("phase"), *(F.col(f"{phase}_{x}").alias(x) for x in ("n", "mean", "var", "min", "max")))

    pairs = (sides.select(*GROUP, side("neutral").alias("b"), F.explode(F.array(side("el_nino"), side("la_nina"))).alias("a"))
             .filter("a.n >= 2 and b.n >= 2 and (a.min < a.max or b.min < b.max)"))
    ea, eb = F.col("a.var") / F.col("a.n"), F.col("b.var") / F.col("b.n")
    freedom = (ea + eb) ** 2 / (ea ** 2 / (F.col("a.n") - 1) + eb ** 2 / (F.col("b.n") - 1))
    difference = F.col("a.mean") - F.col("b.mean")
    return pairs.select("a.phase", *GROUP, F.col("a.n").alias("n_phase"), F.col("b.n").alias("n_neutral"),
                        difference.alias("difference"), two_sided_p(difference / F.sqrt(ea + eb), freedom).alias("p_value"))


def false_discovery_rate(tests: DataFrame, family: list[str]) -> DataFrame:
    """Add ``p_adjusted``, the Benjamini-Hochberg adjusted ``p_value`` among all rows of the same ``family``.

    A family may hold a test for every cell of the grid, so its ranks aren't taken in one task. The rows are split into
    ranges of p-values; ranks and minima within a range are completed by the sizes and minima of the other ranges.
    """
    # Written once: a second run could cut the ranges elsewhere.
    ranged = (tests.repartitionByRange(*family, "p_value").withColumn("__range", F.spark_partition_id())).checkpoint()
    within = Window.partitionBy(*family, "__range")
    # Equal p-values share the highest rank: the default frame ends with the last equal row.
    ranked = ranged.withColumn("__rank", F.count("*").over(within.orderBy("p_value")))
    ranges = ranged.groupBy(*family, "__range").agg(F.count("*").alias("__n"))
    order = Window.partitionBy(*family).orderBy("__range")
    ranges = (ranges.withColumn("__before", F.sum("__n").over(order) - F.col("__n"))
              .withColumn("__all", F.sum("__n").over(Window.partitionBy(*family))).drop("__n"))
    scaled = (ranked.join(ranges, [*family, "__range"])
              .withColumn("__q", F.col("p_value") * (F.col("__all") / (F.col("__before") + F.col("__rank")))))
    later = (scaled.groupBy(*family, "__range").agg(F.min("__q").alias("__least"))
             .withColumn("__later", F.min("__least").over(order.rowsBetween(1, Window.unboundedFollowing))).drop("__least"))
    own = F.min("__q").over(within.orderBy(F.desc("p_value")))
    return (scaled.join(later, [*family, "__range"]).withColumn("p_adjusted", F.least(own, "__later"))
            .select(*tests.columns, "p_adjusted"))
