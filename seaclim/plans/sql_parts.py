"""SQL fragments shared by the DuckDB statements that state what the queries return.

Each statement sits beside its query's code as a top-level constant and runs
over the input tables registered as views under their own names. Calendar
fields are taken in UTC with ``timezone('UTC', ts)``.
"""

# Current decoded value per observation key: latest ingested_at, then larger raw.
CURRENT_CTE = """
cand AS (
  SELECT d.variable, d.obs_time, d.depth, d.lat, d.lon, d.grid, d.raw, d.ingested_at, d.source_file,
         CASE WHEN d.raw IS NOT NULL AND d.raw <> e.fill_value AND d.raw BETWEEN e.valid_min AND e.valid_max
              THEN CAST(d.raw AS DOUBLE) * e.scale_factor + e.add_offset END AS value
  FROM ocean_daily d JOIN var_encoding e ON d.variable = e.variable),
cur AS (
  SELECT variable, obs_time, depth, lat, lon, grid, value, ingested_at, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY variable, obs_time, depth, lat, lon
                                 ORDER BY ingested_at DESC, raw DESC NULLS LAST, source_file DESC) AS rn
    FROM cand) WHERE rn = 1)"""


# Phase of every distinct index month: thresholds +-0.5 inclusive, runs of >= 5
# consecutive calendar months (a missing month breaks a run).
PHASE_CTE = """
idx AS (SELECT DISTINCT datetime, oni FROM climate_index),
fl AS (SELECT datetime, oni, year(datetime) * 12 + month(datetime) AS serial,
              coalesce(oni >= 0.5, false) AS warm, coalesce(oni <= -0.5, false) AS cold FROM idx),
kd AS (SELECT *, CASE WHEN warm THEN 'w' WHEN cold THEN 'c' END AS kind FROM fl),
rn AS (SELECT *, CASE WHEN kind IS NOT NULL
                      THEN serial - row_number() OVER (PARTITION BY kind ORDER BY serial) END AS run_id FROM kd),
rl AS (SELECT *, CASE WHEN kind IS NOT NULL THEN count(*) OVER (PARTITION BY kind, run_id) END AS run_length
       FROM rn),
ph AS (SELECT datetime, CAST(date_trunc('month', datetime) AS DATE) AS month_start,
              CAST(year(datetime) AS INTEGER) AS year, CAST(month(datetime) AS INTEGER) AS month, oni, warm, cold,
              CAST(run_length AS INTEGER) AS run_length, kind, run_id,
              CASE WHEN warm AND run_length >= 5 THEN 'el_nino'
                   WHEN cold AND run_length >= 5 THEN 'la_nina' ELSE 'neutral' END AS phase FROM rl)"""


# Monthly product, exact repeats once, NaN as NULL.
MONTHLY_CTE = """
mv AS (SELECT DISTINCT month_time, variable, depth, lat, lon,
              CASE WHEN isnan(value) THEN NULL ELSE CAST(value AS DOUBLE) END AS value FROM ocean_monthly)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


def stats_sql(v: str, strict: bool) -> str:
    def g(expr: str) -> str:
        return f"CASE WHEN count({v}) = count(*) THEN {expr} END" if strict else expr
    return f"""{g(f'avg({v})')} AS mean, {g(f'stddev_pop({v})')} AS std, min({v}) AS min, max({v}) AS max,
       {g(f'quantile_cont({v}, 0.5)')} AS median, {g(f'quantile_cont({v}, 0.05)')} AS quantile_05,
       {g(f'quantile_cont({v}, 0.95)')} AS quantile_95, count({v}) AS n_values"""


def composite_sql(values_cte: str, time_col: str) -> str:
    return f"""{values_cte},
v AS (SELECT x.variable, x.depth, x.lat, x.lon, CAST(month(timezone('UTC', x.{time_col})) AS INTEGER) AS month,
             x.value, p.phase
      FROM src x LEFT JOIN ph p ON p.month_start = CAST(date_trunc('month', timezone('UTC', x.{time_col})) AS DATE)),
cells AS (SELECT DISTINCT variable, depth, lat, lon FROM v),
grid AS (SELECT c.*, CAST(m.month AS INTEGER) AS month, q.phase FROM cells c
         JOIN range(1, 13) m(month) ON true
         JOIN (VALUES ('alltime'), ('el_nino'), ('la_nina'), ('neutral')) q(phase) ON true),
st AS (SELECT variable, depth, lat, lon, month, 'alltime' AS phase, {stats_sql('value', True)}
       FROM v GROUP BY ALL
       UNION ALL
       SELECT variable, depth, lat, lon, month, phase, {stats_sql('value', False)}
       FROM v WHERE phase IS NOT NULL GROUP BY ALL)
SELECT g.variable, g.phase, g.month, g.depth, g.lat, g.lon, s.mean, s.std, s.min, s.max, s.median,
       s.quantile_05, s.quantile_95, coalesce(s.n_values, 0) AS n_values
FROM grid g LEFT JOIN st s ON g.variable = s.variable AND g.depth IS NOT DISTINCT FROM s.depth
     AND g.lat = s.lat AND g.lon = s.lon AND g.month = s.month AND g.phase = s.phase"""


# Point in ring (boundary inclusive) by counting edge crossings of a ray.
RING_EDGES_CTE = """
edges AS (
  SELECT region_id, region_name,
         vertices[i].lon AS x1, vertices[i].lat AS y1,
         vertices[CASE WHEN i = len(vertices) THEN 1 ELSE i + 1 END].lon AS x2,
         vertices[CASE WHEN i = len(vertices) THEN 1 ELSE i + 1 END].lat AS y2
  FROM region_polygon, range(1, len(vertices) + 1) r(i)),
cells AS (SELECT DISTINCT lat, lon FROM ocean_monthly),
hits AS (
  SELECT e.region_id, e.region_name, c.lat, c.lon,
         sum(CASE WHEN (e.y1 > c.lat) <> (e.y2 > c.lat)
                   AND c.lon < (e.x2 - e.x1) * (c.lat - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS crossings,
         bool_or(abs((e.x2 - e.x1) * (c.lat - e.y1) - (e.y2 - e.y1) * (c.lon - e.x1)) <= 1e-9
                 AND c.lon BETWEEN least(e.x1, e.x2) - 1e-9 AND greatest(e.x1, e.x2) + 1e-9
                 AND c.lat BETWEEN least(e.y1, e.y2) - 1e-9 AND greatest(e.y1, e.y2) + 1e-9) AS on_edge
  FROM edges e JOIN cells c ON true GROUP BY ALL),
rc AS (SELECT region_id, region_name, lat, lon FROM hits WHERE crossings % 2 = 1 OR on_edge)"""


GRID_SQL = "CASE WHEN variable IN ('u', 'v') THEN 'u' ELSE 't' END"
