"""Climate phases from a hand-made monthly index: thresholds, runs, missing months, crops."""

from datetime import date

from seaclim.operators import phases as ph

SCHEMA = "datetime date, oni double, month int, year int"


def index_rows(start_year, values):
    rows = []
    for i, v in enumerate(values):
        y, m = start_year + i // 12, i % 12 + 1
        rows.append((date(y, m, 15), v, m, y))
    return rows


def test_runs_thresholds_and_gaps(spark):
    values = ([0.5, 0.7, 0.9, 0.6, 0.5]      # five warm months, 0.5 inclusive: el_nino
              + [0.0]
              + [0.8, 0.9, 1.0, 1.1]          # four warm months: too short
              + [-0.5, -0.6, -0.7, -0.8, -0.9, -1.0]  # six cold months: la_nina
              + [None]                         # missing value: neither warm nor cold
              + [0.6, 0.6, 0.6, 0.6, 0.6, 0.6])
    rows = index_rows(1990, values)
    # repeated identical row, as in the delivered index
    rows.append(rows[3])
    idx = spark.createDataFrame(rows, SCHEMA)
    got = {r.datetime: r.phase for r in ph.phase_months(idx).collect()}
    assert len(got) == len(values)
    phases = [got[r[0]] for r in index_rows(1990, values)]
    assert phases[:5] == ["el_nino"] * 5
    assert phases[5:10] == ["neutral"] * 5
    assert phases[10:16] == ["la_nina"] * 6
    assert phases[16] == "neutral"
    assert phases[17:] == ["el_nino"] * 6


def test_missing_month_breaks_a_run(spark):
    rows = index_rows(2000, [0.9] * 8)
    del rows[4]   # month five absent: two runs of four
    idx = spark.createDataFrame(rows, SCHEMA)
    assert {r.phase for r in ph.phase_months(idx).collect()} == {"neutral"}
    assert ph.event_runs(ph.phase_months(idx)).count() == 0


def test_event_detected_before_the_crop_keeps_its_length(spark):
    # a warm run of six months from 1992-10 to 1993-03: only three months fall after the crop
    values = [0.0] * 9 + [0.9] * 6 + [0.0] * 12
    idx = spark.createDataFrame(index_rows(1992, values), SCHEMA)
    months = ph.phase_months(idx)
    inside = {(r.year, r.month): r.phase for r in months.filter("year = 1993").collect()}
    assert [inside[(1993, m)] for m in (1, 2, 3)] == ["el_nino"] * 3
    totals = {r.phase: r for r in ph.phase_totals(months, date(1993, 1, 1), date(1993, 12, 31)).collect()}
    assert totals["el_nino"].n_months == 3 and totals["el_nino"].n_events == 1
    assert sum(t.n_months for t in totals.values()) == 12
    assert abs(sum(t.share for t in totals.values()) - 1.0) < 1e-12
    runs = ph.event_runs(months).collect()
    assert len(runs) == 1 and runs[0].n_months == 6 and runs[0].peak_oni == 0.9


def test_daily_calendar_covers_every_day(spark):
    idx = spark.createDataFrame(index_rows(2000, [0.9] * 5 + [0.0] * 7), SCHEMA)
    cal = ph.daily_calendar(idx, date(2000, 1, 1), date(2000, 12, 31)).collect()
    assert len(cal) == 366
    by_month = {}
    for r in cal:
        by_month.setdefault(r.date.month, set()).add(r.phase)
    assert all(by_month[m] == {"el_nino"} for m in range(1, 6))
    assert all(by_month[m] == {"neutral"} for m in range(6, 13))
