"""Per-home stream state: arrival gaps and home-days that close on event time.

Each home's rows arrive in ``seq`` order; a micro-batch may cut anywhere.
The tracker keeps, per home, the last reading, the highest event time seen by
each closing rule, the accumulators of days still open and the previous closed
day's meter maxima, so its size doesn't grow with the home's history.  A row at
or before the last ``seq`` is a resent copy and is dropped.  Senders that don't
keep to that order need the point store (``streaming.live``) instead.

A day closes for a home when a row of that home (of the kind the rule
watches) arrives with an event time at least ``delay`` after the day's end.
Rows that arrive after their day closed are ignored; each closed day is
emitted exactly once.  Other homes never close a home's days, which a
Spark watermark (global to the query) could not express.

The functions here work on one home's rows of one batch as a pandas frame,
vectorised; Spark groups the batch by home and runs them through
``applyInPandasWithState``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd

from meterline.schema import ADMIT_MAX_GAP_S, TEN_DAY_MIN_GAP_S, TWO_DAY_GAP_S
from meterline.schema import SECONDS_PER_DAY as DAY

# Sums and maxima kept per open day of full readings.
FULL_SUMS = ["th1", "th2", "hvac1", "hvac2", "miac1", "miac2", "mov1"]
FULL_MAXES = ["etot", "wtot"]


@dataclass
class DayRule:
    """Which rows count and close days, and how long after a day's end."""

    watch: str  # "full", "admitted" or "any": rows whose times close days
    delay_s: int


@dataclass
class HomeState:
    last_seq: int | None = None
    last_t: int | None = None
    hwm: dict = field(default_factory=dict)  # rule name -> highest watched time
    full_days: dict = field(default_factory=dict)  # rule -> {day: [n, sums..., maxes...]}
    water_days: dict = field(default_factory=dict)  # rule -> {day: micro-units}
    prev_max: dict = field(default_factory=dict)  # rule -> [etot, wtot]
    pending: dict = field(default_factory=dict)  # side -> {day: value}

    def dumps(self) -> str:
        return json.dumps(self.__dict__)

    @classmethod
    def loads(cls, text: str | None) -> "HomeState":
        if not text:
            return cls()
        return cls(**json.loads(text))


def order_batch(pdf: pd.DataFrame, st: HomeState) -> pd.DataFrame:
    """The batch's new readings in seq order with their ``gap``; copies of earlier ones are dropped."""
    pdf = pdf.sort_values("seq", kind="stable").drop_duplicates("seq")
    if st.last_seq is not None:
        pdf = pdf[pdf["seq"] > st.last_seq]
    pdf = pdf.reset_index(drop=True)
    prev = pdf["timeday"].shift(1).astype("float64")
    if not pdf.empty:
        prev.iloc[0] = np.nan if st.last_t is None else float(st.last_t)
        st.last_seq, st.last_t = int(pdf["seq"].iloc[-1]), int(pdf["timeday"].iloc[-1])
    return pdf.assign(gap=prev - pdf["timeday"].astype("float64"))


def flags(pdf: pd.DataFrame) -> pd.DataFrame:
    gap = pdf["gap"]
    th1 = pdf["th1"].fillna(0) if "th1" in pdf else pd.Series(0, index=pdf.index)
    return pdf.assign(
        is_full=th1 > 0,
        admitted=(gap <= ADMIT_MAX_GAP_S).fillna(False),
        two_day_late=(gap == TWO_DAY_GAP_S).fillna(False),
        ten_day_late=(gap >= TEN_DAY_MIN_GAP_S).fillna(False),
        day_n=np.floor_divide(pdf["timeday"].astype("int64"), DAY),
    )


def counted_open(pdf: pd.DataFrame, st: HomeState, name: str, rule: DayRule) -> pd.Series:
    """Rows of the watched kind whose day was still open when they arrived."""
    watched = {"full": pdf["is_full"], "admitted": pdf["admitted"], "any": pd.Series(True, index=pdf.index)}[rule.watch]
    t = pdf["timeday"].astype("float64").where(watched)
    before = t.cummax().ffill().shift(1)
    old = st.hwm.get(name)
    if old is not None:
        before = before.fillna(old).clip(lower=old)
    day_end = (pdf["day_n"] + 1) * DAY
    open_when_arrived = before.isna() | (before < day_end + rule.delay_s)
    new_hwm = t.max()
    if not np.isnan(new_hwm):
        st.hwm[name] = max(float(new_hwm), old if old is not None else float("-inf"))
    return open_when_arrived


def closed_days(st: HomeState, name: str, rule: DayRule, days) -> list[int]:
    hwm = st.hwm.get(name)
    if hwm is None:
        return []
    return sorted(int(d) for d in days if (int(d) + 1) * DAY + rule.delay_s <= hwm)


def add_full(st: HomeState, name: str, rows: pd.DataFrame) -> None:
    acc = st.full_days.setdefault(name, {})
    if rows.empty:
        return
    filled = rows[FULL_SUMS + FULL_MAXES].fillna(0)
    g = filled.groupby(rows["day_n"])
    sums = g[FULL_SUMS].sum()
    maxes = g[FULL_MAXES].max()
    counts = g.size()
    for d in counts.index:
        key = str(int(d))
        cur = acc.get(key)
        new = [int(counts[d])] + [float(sums.at[d, c]) for c in FULL_SUMS] + [float(maxes.at[d, c]) for c in FULL_MAXES]
        if cur is None:
            acc[key] = new
        else:
            acc[key] = [cur[0] + new[0]] + [a + b for a, b in zip(cur[1:8], new[1:8])] + [
                max(a, b) for a, b in zip(cur[8:], new[8:])
            ]


def add_water(st: HomeState, name: str, rows: pd.DataFrame) -> None:
    acc = st.water_days.setdefault(name, {})
    if rows.empty:
        return
    micro = np.round(rows["w1"].fillna(0.0).astype("float64") * 1_000_000).astype("int64")
    for d, v in micro.groupby(rows["day_n"]).sum().items():
        key = str(int(d))
        acc[key] = acc.get(key, 0) + int(v)


def full_figures(acc: list) -> dict:
    n, th1, th2, hvac1, hvac2, miac1, miac2, mov1, etot, wtot = acc
    return {
        "avgTh1": th1 / n,
        "avgTh2": th2 / n,
        "sumHvac1": hvac1,
        "sumHvac2": hvac2,
        "sumMiac1": miac1,
        "sumMiac2": miac2,
        "maxEtot": max(etot, -1.0),
        "sumMov1": mov1,
        "maxWtot": max(wtot, -1.0),
    }


def close_full_days(st: HomeState, name: str, rule: DayRule) -> list[dict]:
    """Pop closed full days in day order, with figures and meter deltas."""
    acc = st.full_days.setdefault(name, {})
    out = []
    for d in closed_days(st, name, rule, acc.keys()):
        fig = full_figures(acc.pop(str(d)))
        prev = st.prev_max.get(name)
        fig["diffMaxEtot"] = 0.0 if prev is None else fig["maxEtot"] - prev[0]
        fig["diffMaxWtot"] = 0.0 if prev is None else fig["maxWtot"] - prev[1]
        st.prev_max[name] = [fig["maxEtot"], fig["maxWtot"]]
        fig["day_n"] = d
        out.append(fig)
    return out


def close_water_days(st: HomeState, name: str, rule: DayRule) -> list[dict]:
    acc = st.water_days.setdefault(name, {})
    return [{"day_n": d, "sumW1": acc.pop(str(d)) / 1_000_000} for d in closed_days(st, name, rule, acc.keys())]
