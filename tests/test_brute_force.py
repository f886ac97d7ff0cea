"""Queries without a SQL statement, checked against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import numpy as np
import pandas as pd

from tillflow.operators import customers as C
from tillflow.operators import dashboard as D
from tillflow.operators.fraud import fraud_flags
from tillflow.plans import batch_jobs, customers, stream_jobs
from tillflow.plans.tables import bus, landed
from tillflow.sources.bus import decode_transactions


def _pd(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def test_json_records_parse_back_to_the_panels(spark, odd_dir):
    tx = landed(spark, odd_dir)
    recs = defaultdict(dict)
    for r in batch_jobs.json_records(spark, odd_dir).collect():
        recs[r.panel][r.position] = json.loads(r.record)
    stats = D.dashboard_stats(tx).first().asDict()
    assert recs["stats"][1] == stats
    top = [r.asDict() for r in D.dashboard_top_transactions(tx).collect()]
    assert [recs["top_transactions"][i + 1] for i in range(len(top))] == [
        {**t, "amount": None if t["amount"] is None or math.isnan(t["amount"]) else t["amount"]} for t in top
    ]
    recent = [r.asDict() for r in D.recent_transactions(tx).collect()]
    assert len(recs["recent_transactions"]) == len(recent) == 20
    for i, row in enumerate(recent):
        got = recs["recent_transactions"][i + 1]
        assert set(got) == set(row)
        assert all(_same(got[k], v) or (v is not None and isinstance(v, float) and math.isnan(v) and got[k] is None) for k, v in row.items())


def test_refresh_records_equal_each_panel(spark, odd_dir):
    tx = landed(spark, odd_dir)
    recs = defaultdict(dict)
    for r in batch_jobs.dashboard_refresh(spark, odd_dir).collect():
        recs[r.panel][r.position] = json.loads(r.record)
    assert recs["stats"][1] == D.dashboard_stats(tx).first().asDict()
    for panel, fn in (("categories", D.dashboard_categories), ("cities", D.dashboard_cities), ("payments", D.dashboard_payments)):
        rows = [r.asDict() for r in fn(tx).collect()]
        assert [recs[panel][i + 1] for i in range(len(rows))] == rows
    assert len(recs["top_transactions"]) == 10


def test_rfm_scores_match_a_pandas_computation(spark, sf001):
    tx = _pd(landed(spark, sf001))
    known = tx[tx.user_id.notna() & tx.timestamp.notna()].copy()
    known["amt"] = known.amount.where(~known.amount.isna() & np.isfinite(known.amount.fillna(0)))
    as_of = known.timestamp.max()
    per = known.groupby("user_id").agg(last=("timestamp", "max"), n=("timestamp", "size"), spend=("amt", "sum"))
    got = _pd(customers.rfm_scores(spark, sf001)).set_index("user_id")
    assert set(got.index) == set(per.index)
    for uid, row in per.iterrows():
        g = got.loc[uid]
        assert g.frequency == row.n
        assert g.recency_days == (as_of - row["last"]).days
        assert math.isclose(g.monetary, row.spend, rel_tol=1e-9, abs_tol=1e-6)
    for col in ("r_score", "f_score", "m_score"):
        assert got[col].between(1, 5).all()
    ordered = got.sort_values("monetary")
    assert ordered.m_score.is_monotonic_increasing
    assert got.sort_values("recency_days").r_score.is_monotonic_decreasing


def test_segments_partition_the_users(spark, sf001):
    seg = _pd(customers.customer_segments(spark, sf001))
    rfm = customers.rfm_scores(spark, sf001)
    assert seg.users.sum() == rfm.count()
    assert set(seg.segment) <= {"champions", "loyal", "new", "at_risk", "hibernating", "regular"}


def test_cohort_retention_matches_pandas(spark, sf001):
    tx = _pd(landed(spark, sf001))
    known = tx[tx.user_id.notna() & tx.timestamp.notna()].copy()
    known["week"] = known.timestamp.dt.to_period("W-SUN").dt.start_time
    pairs = known[["user_id", "week"]].drop_duplicates()
    pairs["cohort"] = pairs.groupby("user_id").week.transform("min")
    pairs["after"] = (pairs.week - pairs.cohort).dt.days // 7
    expected = pairs.groupby(["cohort", "after"]).size().to_dict()
    got = {(r.cohort_start, r.periods_after): r.active_users for r in customers.cohort_retention(spark, sf001).collect()}
    assert got == {(c.to_pydatetime(), a): n for (c, a), n in expected.items()}


def test_period_comparison_matches_python(spark, sf001):
    got = {r.metric: r for r in customers.period_comparison(spark, sf001).collect()}
    tx = _pd(landed(spark, sf001))
    tx = tx[tx.timestamp.notna()]
    end_day = tx.timestamp.max().normalize()
    base = tx[(tx.timestamp >= end_day - pd.Timedelta(days=13)) & (tx.timestamp < end_day - pd.Timedelta(days=6))]
    other = tx[(tx.timestamp >= end_day - pd.Timedelta(days=6)) & (tx.timestamp < end_day + pd.Timedelta(days=1))]
    assert got["transactions"].base_value == len(base) and got["transactions"].other_value == len(other)
    assert got["active_users"].other_value == other.user_id.dropna().nunique()
    assert math.isclose(got["revenue"].base_value, base.amount[np.isfinite(base.amount)].sum(), rel_tol=1e-9)


def test_forecast_trend_matches_least_squares(spark, sf001):
    fc = _pd(customers.revenue_forecast(spark, sf001))
    tx = _pd(landed(spark, sf001))
    tx = tx[tx.timestamp.notna()].copy()
    tx["day"] = tx.timestamp.dt.normalize()
    tx["amt"] = tx.amount.where(np.isfinite(tx.amount))
    last = tx.day.max()
    days = pd.date_range(last - pd.Timedelta(days=27), last)
    for cat in ["Audio & Video", "Kitchen"]:
        daily = tx[tx.category == cat].groupby("day").amt.sum().reindex(days, fill_value=0.0)
        slope, intercept = np.polyfit(np.arange(28), daily.values, 1)
        rows = fc[fc.category == cat].sort_values("forecast_date")
        assert len(rows) == 7
        assert math.isclose(rows.slope.iloc[0], slope, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(rows.forecast_revenue.iloc[0], intercept + slope * 28, rel_tol=1e-6, abs_tol=1e-6)


def test_fraud_flags_match_the_rules(spark, sf001):
    decoded = decode_transactions(bus(spark, sf001), keep_position=True, carry=("timestamp",))
    got = {(r.partition, r.offset): sorted(r.reasons) for r in fraud_flags(decoded).collect()}
    expected = {}
    for r in decoded.collect():
        a, q, t, b = r.amount, r.quantity, r.timestamp, r.bus_timestamp
        reasons = []
        if a is not None and not math.isnan(a) and a > 1000:
            reasons.append("high_amount")
        if a is not None and not math.isnan(a) and a < 0:
            reasons.append("refund")
        if q is not None and (q <= 0 or q > 100):
            reasons.append("bad_quantity")
        if a is None or math.isnan(a):
            reasons.append("unreadable_amount")
        if t is None:
            reasons.append("unreadable_time")
        else:
            delay = (b - t).total_seconds()
            if delay > 24 * 3600:
                reasons.append("very_late")
            if delay < -300:
                reasons.append("ahead_of_send")
        if reasons:
            expected[(r.partition, r.offset)] = sorted(reasons)
    assert got == expected
    streamed = {(r.partition, r.offset) for r in stream_jobs.fraud_detection(spark, sf001).collect()}
    assert streamed == set(expected)
