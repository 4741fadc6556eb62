"""Stateful per-home processors for ``applyInPandasWithState``.

Each processor takes one home's rows of a micro-batch, updates that home's
``HomeState`` (stored as one JSON string per home) and returns the rows it
emits.  Spark shuffles a batch by ``home_id``; a batch is bounded by the
trigger size, and the state per home holds only open days.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from meterline.schema import SECONDS_PER_DAY as DAY
from meterline.streaming.tracker import (
    DayRule,
    HomeState,
    add_full,
    add_water,
    close_full_days,
    close_water_days,
    closed_days,
    counted_open,
    flags,
    full_figures,
    order_batch,
)

# Sparse late rows have all-null sensor columns; pandas warns when such
# frames are concatenated while batches are assembled, which is expected here.
warnings.filterwarnings("ignore", message="The behavior of DataFrame concatenation", category=FutureWarning)

STATE_SCHEMA = "state string"

FULL_RULE = DayRule("full", 1)
WATER_RULE = DayRule("admitted", DAY)
REPORT_RULE = DayRule("any", 3 * DAY)

FULL_DAY_FIGURES = ["avgTh1", "avgTh2", "sumHvac1", "sumHvac2", "sumMiac1", "sumMiac2", "maxEtot", "sumMov1", "maxWtot"]
FULL_DAYS_SCHEMA = "home_id long, day_n long, " + ", ".join(
    f"{c} double" for c in FULL_DAY_FIGURES + ["diffMaxEtot", "diffMaxWtot"]
)
WATER_DAYS_SCHEMA = "home_id long, day_n long, sumW1 double"
RESIDUAL_SCHEMA = "home_id long, day_n long, aggDiffWto_DayW1 double"
REPORT_FIGURES = [
    "avgTh1", "avgTh2", "sumHvac1", "sumHvac2", "sumMiac1", "sumMiac2", "maxEtot", "sumMov1", "sumW1",
    "maxWtot", "diffMaxEtot", "diffMaxWtot", "aggDiffWto_DayW1", "aggDayEtot_Hvac_Miac",
]
REPORT_SCHEMA = "home_id long, day_n long, " + ", ".join(f"{c} double" for c in REPORT_FIGURES)


_DTYPES = {"long": "Int64", "double": "float64", "boolean": "boolean"}


def _fields(schema: str) -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ")[:2]) for part in schema.split(",")]


def _columns(schema: str) -> list[str]:
    return [name for name, _ in _fields(schema)]


def _frame(rows: list[dict], schema: str) -> pd.DataFrame:
    """Rows as a frame typed like the output schema (empty frames included)."""
    frame = pd.DataFrame(rows, columns=_columns(schema))
    return frame.astype({name: _DTYPES[t] for name, t in _fields(schema)})


#: Rows that are worked on at once; a very busy home may send many more in one micro-batch.
ROWS_AT_ONCE = 50_000
#: Frames that are joined at once as they come in; Spark sends frames of 10,000 rows by default.
FRAMES_AT_ONCE = 32


def _gathered(pdfs: Iterator[pd.DataFrame], st: HomeState) -> dict[str, np.ndarray]:
    """A micro-batch's readings of a home, each column in one array.

    Copies of readings from earlier micro-batches are left out as they come in.
    Small frames are joined early and columns one by one, so that no second copy of
    all rows is held.
    """
    pieces: dict[str, list[np.ndarray]] = {}
    for some in batched(pdfs, FRAMES_AT_ONCE):
        new = pd.concat([pdf if st.last_seq is None else pdf[pdf["seq"] > st.last_seq] for pdf in some], ignore_index=True)
        for name in new.columns.drop("home_id"):
            pieces.setdefault(name, []).append(new[name].to_numpy(copy=True))
    return {name: np.concatenate(pieces.pop(name)) for name in list(pieces)}


def _begin(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> tuple[int, HomeState, Iterator[pd.DataFrame]]:
    """The home, its state, and its new readings in ``seq`` order, part by part."""
    st = HomeState.loads(state.get[0] if state.exists else None)

    def parts() -> Iterator[pd.DataFrame]:
        batch = _gathered(pdfs, st)
        order = np.argsort(batch["seq"], kind="stable")
        for first in range(0, len(order), ROWS_AT_ONCE):
            part = order[first : first + ROWS_AT_ONCE]
            rows = flags(order_batch(pd.DataFrame({name: values[part] for name, values in batch.items()}), st))
            if not rows.empty:
                yield rows

    return int(key[0]), st, parts()


def _finish(state: GroupState, st: HomeState) -> None:
    state.update((st.dumps(),))


def full_days(key, pdfs, state: GroupState) -> Iterator[pd.DataFrame]:
    """Closed days of full readings (one second after the day ends), with deltas."""
    home, st, parts = _begin(key, pdfs, state)
    for rows in parts:
        counted = counted_open(rows, st, "full", FULL_RULE)
        add_full(st, "full", rows[rows["is_full"] & counted])
    closed = close_full_days(st, "full", FULL_RULE)
    _finish(state, st)
    if closed:
        yield _frame([{"home_id": home, **c} for c in closed], FULL_DAYS_SCHEMA)


def water_days(key, pdfs, state: GroupState) -> Iterator[pd.DataFrame]:
    """Closed days of admitted water (one day after the day ends)."""
    home, st, parts = _begin(key, pdfs, state)
    for rows in parts:
        counted = counted_open(rows, st, "water", WATER_RULE)
        add_water(st, "water", rows[rows["admitted"] & counted])
    closed = close_water_days(st, "water", WATER_RULE)
    _finish(state, st)
    if closed:
        yield _frame([{"home_id": home, **c} for c in closed], WATER_DAYS_SCHEMA)


def residual_water(key, pdfs, state: GroupState) -> Iterator[pd.DataFrame]:
    """Water residual once a home-day has closed on both sides and exists on both.

    A closed side waits in state for the other; it is evicted once the other
    side has closed that day without a value, since it can no longer match.
    """
    home, st, parts = _begin(key, pdfs, state)
    for rows in parts:
        add_full(st, "full", rows[rows["is_full"] & counted_open(rows, st, "full", FULL_RULE)])
        add_water(st, "water", rows[rows["admitted"] & counted_open(rows, st, "water", WATER_RULE)])
    meter = st.pending.setdefault("meter", {})
    water = st.pending.setdefault("water", {})
    for c in close_full_days(st, "full", FULL_RULE):
        meter[str(c["day_n"])] = c["diffMaxWtot"]
    for c in close_water_days(st, "water", WATER_RULE):
        water[str(c["day_n"])] = c["sumW1"]
    out = []
    for d in sorted(set(meter) & set(water), key=int):
        out.append({"home_id": home, "day_n": int(d), "aggDiffWto_DayW1": meter.pop(d) - water.pop(d)})

    def closed(rule_name: str, rule, d: str) -> bool:
        hwm = st.hwm.get(rule_name)
        return hwm is not None and (int(d) + 1) * DAY + rule.delay_s <= hwm

    for d in list(meter):
        if closed("water", WATER_RULE, d) and d not in st.water_days.get("water", {}):
            meter.pop(d)
    for d in list(water):
        if closed("full", FULL_RULE, d) and d not in st.full_days.get("full", {}):
            water.pop(d)
    _finish(state, st)
    if out:
        yield _frame(out, RESIDUAL_SCHEMA)


def report_days(key, pdfs, state: GroupState) -> Iterator[pd.DataFrame]:
    """The daily report per closed home-day (three days after the day ends).

    Any row of the home moves its clock; full rows feed the sensor figures
    and admitted rows the water sum, both only while their day is open.
    """
    home, st, parts = _begin(key, pdfs, state)
    for rows in parts:
        counted = counted_open(rows, st, "report", REPORT_RULE)
        add_full(st, "report", rows[rows["is_full"] & counted])
        add_water(st, "report", rows[rows["admitted"] & counted])
    fulls = st.full_days.setdefault("report", {})
    waters = st.water_days.setdefault("report", {})
    out = []
    for d in closed_days(st, "report", REPORT_RULE, set(fulls) | set(waters)):
        row = {"home_id": home, "day_n": d}
        acc = fulls.pop(str(d), None)
        if acc is not None:
            fig = full_figures(acc)
            prev = st.prev_max.get("report")
            fig["diffMaxEtot"] = 0.0 if prev is None else fig["maxEtot"] - prev[0]
            fig["diffMaxWtot"] = 0.0 if prev is None else fig["maxWtot"] - prev[1]
            st.prev_max["report"] = [fig["maxEtot"], fig["maxWtot"]]
            fig["aggDayEtot_Hvac_Miac"] = fig["diffMaxEtot"] - (
                fig["sumHvac1"] + fig["sumHvac2"] + fig["sumMiac1"] + fig["sumMiac2"]
            )
            row.update(fig)
        micro = waters.pop(str(d), None)
        if micro is not None:
            row["sumW1"] = micro / 1_000_000
            if acc is not None:
                row["aggDiffWto_DayW1"] = row["diffMaxWtot"] - row["sumW1"]
        out.append(row)
    _finish(state, st)
    if out:
        yield _frame(out, REPORT_SCHEMA)
