"""Hand-checked cases: decimal rounding, metrics, calendar, payload items, windows, loads, checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seriesmart import schemas
from seriesmart.operators import ingest, loads, marts, metrics, payloads, quality
from seriesmart.sources import api

D = dt.date


def registry(spark, rows=None):
    rows = rows or [(1, "dolar", "Dolar", "daily", D(1984, 1, 1), "BRL"),
                    (11, "selic", "Selic", "daily", D(1986, 1, 1), "%"),
                    (433, "ipca", "IPCA", "monthly", D(1980, 1, 1), "%")]
    return spark.createDataFrame(rows, schemas.SERIES_REGISTRY)


def history(spark, rows):
    data = [(s, d, Decimal(v), d.year) for s, d, v in rows]
    return spark.createDataFrame(data, schemas.SERIES_HISTORY)


SMALL = [(1, D(2024, 1, 2), "5"), (11, D(2024, 1, 2), "1"), (11, D(2024, 1, 3), "1.0001"),
         (11, D(2024, 2, 1), "0"), (11, D(2024, 3, 1), "2"), (11, D(2024, 5, 2), "3"),
         (433, D(2024, 1, 1), "-0.5"), (433, D(2024, 2, 1), "0.25")]


def test_metrics_small_case(spark):
    enriched = metrics.enrich_history(history(spark, SMALL).drop("year"), registry(spark))
    got = {(r.series_id, r.obs_date): (r.pct_change, r.moving_avg) for r in enriched.collect()}
    expected = {
        (1, D(2024, 1, 2)): (None, 5.0), (11, D(2024, 1, 2)): (None, 1.0),
        (11, D(2024, 1, 3)): (0.01, 1.00005), (11, D(2024, 2, 1)): (-100.0, 0.6667),
        (11, D(2024, 3, 1)): (None, 1.000025), (11, D(2024, 5, 2)): (50.0, 1.40002),
        (433, D(2024, 1, 1)): (None, None), (433, D(2024, 2, 1)): (-150.0, None),
    }
    for key, (pct, avg) in expected.items():
        gp, ga = got[key]
        assert (gp is None) == (pct is None) and (pct is None or gp == pytest.approx(pct, abs=1e-9))
        assert (ga is None) == (avg is None) and (avg is None or ga == pytest.approx(avg, abs=1e-4))


def test_mart_small_case_is_exact(spark):
    long = marts.label_indicators(history(spark, SMALL), registry(spark))
    mart = {(r.indicator, r.year_month): r for r in marts.monthly_mart(long).collect()}
    cases = [("Dolar", "2024-01", "5.0000", 1, None), ("Selic", "2024-01", "1.0001", 2, None),
             ("Selic", "2024-02", "0.0000", 1, "-100.00"), ("Selic", "2024-03", "2.0000", 1, None),
             ("Selic", "2024-05", "3.0000", 1, "50.00"), ("IPCA", "2024-01", "-0.5000", 1, None),
             ("IPCA", "2024-02", "0.2500", 1, "-150.00")]
    for label, month, avg, n, mom in cases:
        row = mart[(label, month)]
        assert row.avg_value == Decimal(avg) and row.n_obs == n
        assert row.mom_pct_change == (None if mom is None else Decimal(mom))
    assert mart[("Selic", "2024-05")].prev_avg_value == Decimal("2.0000")


def test_rounding_ties_go_away_from_zero(spark):
    rows = [(11, D(2024, 1, d), v) for d, v in [(2, "0.00005"), (3, "0.00005")]]
    rows += [(1, D(2024, 1, d), v) for d, v in [(2, "-0.00005"), (3, "-0.00005")]]
    long = marts.label_indicators(history(spark, rows), registry(spark))
    got = {r.indicator: r.avg_value for r in marts.monthly_stats(long).collect()}
    assert got == {"Selic": Decimal("0.0001"), "Dolar": Decimal("-0.0001")}


def test_moving_average_frame_edge(spark):
    rows = [(1, D(2024, 1, 1) + dt.timedelta(days=i), str(i + 1)) for i in range(31)]
    out = metrics.moving_average(history(spark, rows), registry(spark)).orderBy("obs_date").collect()
    assert out[29].moving_avg == pytest.approx(15.5) and out[30].moving_avg == pytest.approx(16.5)


def test_calendar_sunday_is_zero_and_month_names(spark):
    long = marts.label_indicators(history(spark, [(1, D(2024, 1, 7), "1")]), registry(spark))
    row = marts.date_dimension(long).collect()[0]
    assert (row.day_of_week, row.month_name, row.year_month, row.quarter) == (0, "January", "2024-01", 1)


def _responses(spark, bodies, status=200):
    rows = [(i + 1, 11, "latest", None, None, None, 5, 1, dt.datetime(2026, 6, 30, 1), status, None, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


# Item texts made up for the test, one per validity rule.
ITEMS = [
    ('{"data":"02/01/2024","valor":"5.75"}', None),
    ('{"data":"3/1/2024","valor":5.8}', None),
    ('{"data":"31/02/2024","valor":"1"}', "bad_date"),
    ('{"data":"2024-01-04","valor":"1"}', "bad_date"),
    ('{"data":"05/01/2024","valor":""}', "bad_value"),
    ('{"data":"08/01/2024","valor":"5,75"}', "bad_value"),
    ('{"data":"09/01/2024"}', "bad_value"),
    ('{"data":"10/01/2024","valor":null}', "bad_value"),
    ('{"data":"11/01/2024","valor":"NaN"}', "bad_value"),
    ('{"data":"01/02/24","valor":"1"}', "bad_date"),
    ('7', "not_object"),
    ('{"valor":"1"}', "bad_date"),
    ('{"data":"12/01/2024","valor":"1000000000000"}', "bad_value"),
    ('{"data":" 15/01/2024 ","valor":" -2.5 "}', None),
]


def test_payload_items_kept_or_rejected_with_reason(spark):
    body = "[" + ",".join(t for t, _ in ITEMS) + "]"
    responses = _responses(spark, [body, "<html>500</html>", "[]"])
    rejects = {(r.response_id, r.position): r.reason for r in payloads.reject_malformed(responses).collect()}
    kept = {r.position: r for r in payloads.parse_payloads(responses).collect()}
    for pos, (_, reason) in enumerate(ITEMS):
        if reason is None:
            assert pos in kept and (1, pos) not in rejects
        else:
            assert rejects[(1, pos)] == reason and pos not in kept
    assert rejects[(2, None)] == "bad_body"
    assert not any(k[0] == 3 for k in rejects)
    assert kept[0].value == Decimal("5.75") and kept[1].obs_date == D(2024, 1, 3)
    assert kept[13].value == Decimal("-2.5") and kept[13].obs_date == D(2024, 1, 15)


def test_usual_items_read_like_any_other(spark):
    """Items in the service's own form give the same as with their fields the other way round. Made up for the test."""
    days = ["02/01/2024", "31/02/2024", "01/01/0000", "29/02/2023", "29/02/1500", "2/1/2024", "00/00/2024"]
    values = ['"1.5"', "-0.00000001", '"999999999999.12345678"', "1000000000000", '"0.123456785"', '" 7 "', '"1,5"', "1e2", "null", "12", '"0012"', '"-"']
    pairs = [(d, v) for d in days for v in values]
    bodies = ["[" + ", ".join(form % pair for pair in pairs) + "]" for form in ('{"data":"%s","valor":%s}', '{ "data" : "%s", "valor" : %s }')]
    bodies.append("[" + ",".join('{"valor":%s,"data":"%s"}' % (v, d) for d, v in pairs) + "]")
    answers = spark.createDataFrame([(i, 0, 200, body) for i, body in enumerate(bodies)], "series_id long, window_no int, http_status int, body string")
    found = {i: [] for i in range(3)}
    for row in loads.answer_items(answers).orderBy("position").collect():
        found[row.series_id].append((row.position, row.obs_date, row.value, row.reason))
    assert len(found[0]) == len(pairs) and found[0] == found[1] == found[2]
    assert {row[3] for row in found[0]} == {None, "bad_date", "bad_value"}


@pytest.mark.parametrize("start, starts", [
    (D(1984, 1, 1), [D(1984, 1, 1), D(1994, 1, 2), D(2004, 1, 3), D(2014, 1, 4), D(2024, 1, 5)]),
    (D(1984, 2, 28), [D(1984, 2, 28), D(1994, 3, 1), D(2004, 3, 2), D(2014, 3, 3), D(2024, 3, 4)]),
    (D(1982, 2, 28), [D(1982, 2, 28), D(1992, 2, 29), D(2002, 3, 1), D(2012, 3, 2), D(2022, 3, 3)]),
    (D(2026, 7, 1), []),
])
def test_request_windows_fold(spark, start, starts):
    reg = registry(spark, [(7, "s", "S", "daily", start, "u")])
    rows = api.request_windows(reg, D(2026, 6, 30)).orderBy("window_no").collect()
    assert [r.date_from for r in rows] == starts
    for a, b in zip(rows, rows[1:]):
        assert b.date_from == a.date_to + dt.timedelta(days=1)
    if rows:
        assert rows[-1].date_to == D(2026, 6, 30)


def test_first_write_wins_and_replay(spark):
    target = spark.createDataFrame([(11, D(2024, 1, 2), Decimal("1.0"), dt.datetime(2024, 1, 2, 6))],
                                   schemas.OBSERVATIONS)
    snap = spark.createDataFrame(
        [(1, D(2024, 1, 5), 11, 0, "2024-01-02", 9.0, dt.datetime(2024, 1, 5, 6)),
         (2, D(2024, 1, 5), 11, 1, "2024-01-03", 2.0, dt.datetime(2024, 1, 5, 6)),
         (3, D(2024, 1, 6), 11, 0, "2024-01-03", 8.0, dt.datetime(2024, 1, 6, 6))],
        schemas.DAILY_SNAPSHOTS)
    valid = ingest.valid_snapshots(snap)
    inserted = loads.rows_to_insert(valid, target, dt.datetime(2026, 6, 30, 6)).collect()
    assert [(r.obs_date, r.value) for r in inserted] == [(D(2024, 1, 3), Decimal("2.0"))]
    audit = {r.run_date: r for r in loads.load_audit(snap, target).collect()}
    assert (audit[D(2024, 1, 5)].inserted, audit[D(2024, 1, 5)].ignored) == (1, 1)
    assert (audit[D(2024, 1, 6)].inserted, audit[D(2024, 1, 6)].ignored) == (0, 1)
    stored = target.unionByName(spark.createDataFrame(inserted, schemas.OBSERVATIONS))
    assert loads.rows_to_insert(valid, stored, dt.datetime(2026, 7, 1)).count() == 0


def test_fetch_outcomes_fail_series_as_a_unit(spark):
    ts = dt.datetime(2026, 6, 30, 1)
    rows = [
        (1, 5, "range", 0, None, None, None, 1, ts, None, "timeout", None),
        (2, 5, "range", 0, None, None, None, 2, ts, None, "timeout", None),
        (3, 5, "range", 0, None, None, None, 3, ts, 200, None, "[]"),
        (4, 5, "range", 1, None, None, None, 1, ts, 500, "HTTP 500", "<html/>"),
        (5, 6, "range", 0, None, None, None, 1, ts, None, "timeout", None),
        (6, 6, "range", 0, None, None, None, 2, ts, None, "timeout", None),
        (7, 6, "range", 0, None, None, None, 3, ts, None, "timeout", None),
        (8, 7, "range", 0, None, None, None, 1, ts, 200, None, "[]"),
    ]
    out = {(r.series_id, r.window_no): r for r in
           api.fetch_with_status(spark.createDataFrame(rows, schemas.API_RESPONSES)).collect()}
    assert out[(5, 0)].succeeded and out[(5, 0)].attempts == 3 and out[(5, 0)].series_failed
    assert not out[(5, 1)].succeeded and out[(5, 1)].attempts == 1
    assert not out[(6, 0)].succeeded and out[(6, 0)].series_failed
    assert out[(7, 0)].succeeded and not out[(7, 0)].series_failed


def test_checks_count_failures(spark):
    df = spark.createDataFrame([("Selic",), ("Selic",), ("X",), ("X",), ("X",), (None,), (None,)],
                               "indicator string")
    checks = [quality.Check("t", "indicator", "not_null"), quality.Check("t", "indicator", "unique"),
              quality.Check("t", "indicator", "accepted_values", quality.ACCEPTED_INDICATORS)]
    got = {r.check_name: r.failures for r in quality.run_checks({"t": df}, checks).collect()}
    assert got == {"not_null": 2, "unique": 2, "accepted_values": 1}
    empty = df.filter(F.lit(False))
    assert all(r.passed for r in quality.run_checks({"t": empty}, checks).collect())


def test_landed_values_round_trip_shortest_form(spark):
    landed = spark.createDataFrame(
        [("5.json", 0, "2024-01-02", 0.1), ("5.json", 1, "2024-01-03", float("nan")),
         ("5.json", 2, "2024-13-01", 1.0), ("x5.json", 0, "2024-01-02", 1.0),
         ("5.json", 3, "2024-01-04", 1.2345678949999999), ("5.json", 4, "2024-01-05", 2e12)],
        schemas.LANDED_FILES)
    loaded = {r.obs_date: r.value for r in ingest.loadable_history(landed).collect()}
    assert loaded == {D(2024, 1, 2): Decimal("0.1"), D(2024, 1, 4): Decimal("1.23456789")}
    reasons = sorted(r.reason for r in ingest.quarantined_history(landed).collect())
    assert reasons == ["bad_date", "bad_value", "bad_value"]
