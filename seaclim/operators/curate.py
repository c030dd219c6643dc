"""Decoding of packed daily values and the curated "current value per key" table.

Packed values are int16 with a per-variable ``scale_factor`` and ``add_offset``;
the fill value and raw values outside ``[valid_min, valid_max]`` mean missing.
Rows arrive more than once: exact repeats, and late corrections that carry a
later ``ingested_at``. The current row of a key is the one with the largest
``ingested_at``, ties going to the larger ``raw`` (NULL lowest).

Selecting the current row is a ``max`` over a struct whose leading fields are
the ordering. Rows are dealt to tasks by cell and month first (``by_cell_month``), so
nothing is reduced, or spilled, before the shuffle.
The same reduction is associative, commutative and idempotent, which is what
makes batch-wise upserts and stream replays give one answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seaclim.functions.timeutil import utc_month, utc_month_start
from seaclim.sources.tables import SCHEMAS, conform

KEY = ["variable", "obs_time", "depth", "lat", "lon"]
CURRENT_COLUMNS = ["variable", "obs_time", "depth", "lat", "lon", "grid", "value",
                   "ingested_at", "source_file"]
#: An observation key with its calendar month.
MONTH_KEY = ["variable", "depth", "lat", "lon", "month", "obs_time"]
#: Rows that one task reduces and writes.
TASK_ROWS = 250_000
DECODED_COLUMNS = ["obs_time", "variable", "grid", "depth", "lat", "lon", "raw", "ingested_at",
                   "source_file", "value", "status"]


def _encoding(encoding: DataFrame) -> DataFrame:
    enc = conform(encoding, SCHEMAS["var_encoding"], "var_encoding")
    return enc.select(
        "variable", "scale_factor", "add_offset", "fill_value", "valid_min", "valid_max",
        F.col("grid").alias("enc_grid"), "has_depth", F.lit(True).alias("known"))


def _physical(raw: Column) -> Column:
    return raw.cast("double") * F.col("scale_factor") + F.col("add_offset")


def _usable(raw: Column) -> Column:
    return (raw.isNotNull() & (raw != F.col("fill_value"))
            & raw.between(F.col("valid_min"), F.col("valid_max")))


def decode_values(daily: DataFrame, encoding: DataFrame) -> DataFrame:
    """One row per input row with its decoded ``value`` and a ``status``.

    status: 'unknown_variable' (no encoding row), 'bad_shape' (grid differs from
    the encoding's, or depth present/absent against ``has_depth``), 'null',
    'fill', 'out_of_range' (bounds inclusive), else 'ok'. ``value`` is NULL
    unless the status is 'ok'.
    """
    daily = conform(daily, SCHEMAS["ocean_daily"], "ocean_daily")
    joined = daily.join(_encoding(encoding), "variable", "left")
    raw = F.col("raw")
    bad_shape = ((F.col("grid") != F.col("enc_grid"))
                 | (F.col("depth").isNull() == F.col("has_depth")))
    status = (F.when(F.col("known").isNull(), "unknown_variable")
              .when(bad_shape, "bad_shape")
              .when(raw.isNull(), "null")
              .when(raw == F.col("fill_value"), "fill")
              .when(~raw.between(F.col("valid_min"), F.col("valid_max")), "out_of_range")
              .otherwise("ok"))
    return (joined.withColumn("status", status)
            .withColumn("value", F.when(F.col("status") == "ok", _physical(raw)))
            .select(*DECODED_COLUMNS))


def candidate_rows(daily: DataFrame, encoding: DataFrame) -> DataFrame:
    """Daily rows of known variables with the decoded value, ready for reduction.

    The inner join with the (broadcast) encoding drops unknown variables before
    any shuffle; decoding happens map-side, row by row.
    """
    daily = conform(daily, SCHEMAS["ocean_daily"], "ocean_daily")
    raw = F.col("raw")
    return (daily.join(_encoding(encoding), "variable", "inner")
            .withColumn("value", F.when(_usable(raw), _physical(raw)))
            .select(*KEY, "grid", "raw", "value", "ingested_at", "source_file"))


def by_cell_month(rows: DataFrame) -> DataFrame:
    """The rows dealt to tasks by cell and UTC calendar month (``month``), for aggregates by ``MONTH_KEY`` without a further shuffle.

    Few observations repeat. To reduce them before the shuffle would fill a task's memory with their keys, spill them and
    save next to nothing. Rows of a cell and month travel together instead and compress well; a cell with many
    observations is spread over its months. Statistics per cell and calendar month need no further shuffle either.
    """
    return (rows.withColumn("month", utc_month("obs_time")).select(*MONTH_KEY, *[c for c in rows.columns if c not in KEY])
            .repartition(*MONTH_KEY[:-1]))


def _newest(rows: DataFrame, keys: list[str]) -> DataFrame:
    best = F.max(F.struct("ingested_at", "raw", "source_file", "grid", "value")).alias("best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, "best.grid", "best.raw", "best.value", "best.ingested_at", "best.source_file")


def reduce_current(rows: DataFrame) -> DataFrame:
    """Keep the current row per key from rows carrying ``raw`` and ``value``.

    Ordering: latest ``ingested_at``, then larger ``raw`` with NULL lowest (struct
    comparison orders NULL fields first); ``source_file`` and ``grid`` only make
    the choice deterministic between otherwise equal rows.
    """
    return _newest(by_cell_month(rows), MONTH_KEY).drop("month")


def reduce_by_year(rows: DataFrame, sizes: list[int]) -> DataFrame:
    """As ``reduce_current``, with the rows of a variable and ``obs_year`` together in few tasks, ready to be written as one partition.

    ``sizes`` are the rows of each variable and year. Tasks take ranges of about ``TASK_ROWS`` rows in the order of variable,
    year and a hash of cell and month, so that each sorts its rows in memory: dealt by hash, several years would meet in
    one task while others stay empty. The rows are shuffled once, for the reduction and for the write.
    """
    tasks = max(-(-sum(sizes) // TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism)
    place = ["variable", "obs_year", "__piece"]
    dealt = rows.withColumn("__piece", F.xxhash64("depth", "lat", "lon", utc_month_start("obs_time"))).repartitionByRange(tasks, *place)
    return _newest(dealt, [*place, "depth", "lat", "lon", "obs_time"]).drop("__piece")


def current_values(daily: DataFrame, encoding: DataFrame) -> DataFrame:
    """Curated daily table: one current decoded value per observation key."""
    return reduce_current(candidate_rows(daily, encoding)).select(*CURRENT_COLUMNS)


# Packing of the "current row" ordering into one exact decimal: microseconds of
# ingested_at, shifted left by 17 bits, plus the rank of raw (0 for NULL, raw +
# 32769 otherwise, so 1..65536). Comparing packed numbers compares
# (ingested_at, raw) with NULL raw lowest, for any ingested_at.
RAW_SLOTS = 131072
RAW_SHIFT = 32769


def latest_packed(daily: DataFrame, encoding: DataFrame) -> DataFrame:
    """Current packed value per observation key: ``(variable, obs_time, depth, lat, lon, month, raw, value)``.

    ``raw`` and the decoded ``value`` are NULL where missing. The rows of a cell and calendar ``month`` lie in one task.

    The same choice as ``current_values`` (latest ``ingested_at``, then larger
    ``raw``) for jobs that need only the value. Rows that tie on both carry the
    same raw value, so the value does not depend on the remaining tie-breaks.
    The ordering is packed into one ``decimal(38,0)``, so the reduction is a
    code-generated hash aggregate over fixed-width buffers, and the scan reads
    neither file names nor grid labels. Missing
    values are told apart after the reduction through a broadcast of the encoding
    table; variables without an encoding are dropped there.
    """
    daily = conform(daily, SCHEMAS["ocean_daily"], "ocean_daily")
    raw = F.col("raw")
    rank = F.when(raw.isNull(), F.lit(0)).otherwise(raw.cast("int") + F.lit(RAW_SHIFT))
    version = (F.unix_micros("ingested_at").cast("decimal(38,0)") * F.lit(RAW_SLOTS) + rank) \
        .cast("decimal(38,0)")
    latest = by_cell_month(daily.select(*KEY, "ingested_at", "raw")).groupBy(*MONTH_KEY).agg(F.max(version).alias("__version"))
    slot = F.pmod(F.col("__version"), F.lit(RAW_SLOTS).cast("decimal(38,0)")).cast("int")
    picked = latest.withColumn("raw", F.when(slot > 0, (slot - F.lit(RAW_SHIFT)).cast("short")))
    return (picked.join(_encoding(encoding), "variable", "inner")
            .select(*KEY, "month", F.when(_usable(raw), raw).alias("raw"), _physical(F.when(_usable(raw), raw)).alias("value")))


def latest_values(daily: DataFrame, encoding: DataFrame) -> DataFrame:
    """Current decoded value per observation key (see ``latest_packed``)."""
    return latest_packed(daily, encoding).drop("month", "raw")


def latest_arrivals(daily: DataFrame, encoding: DataFrame) -> DataFrame:
    """When the current row of each observation of a known variable arrived: ``(variable, obs_time, ..., ingested_at)``."""
    daily = conform(daily, SCHEMAS["ocean_daily"], "ocean_daily")
    return (daily.groupBy(*KEY).agg(F.max("ingested_at").alias("ingested_at"))
            .join(_encoding(encoding).select("variable"), "variable", "left_semi"))
