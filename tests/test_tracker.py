"""The per-home line of readings against a brute-force replay, without Spark."""

import tracemalloc

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.schema import SENSORS
from meterline.streaming import processors
from meterline.streaming.routing import BLOCK_BITS, READING, place
from meterline.streaming.tracker import HomeState, order_batch


class Store:
    """A home's blocks, and which of them were touched."""

    def __init__(self):
        self.blocks, self.held, self.touched = np.zeros(0, np.int64), {}, set()

    def load(self, block):
        self.touched.add(block)
        return self.held[block]

    def add(self, rows):
        self.touched.clear()
        self.blocks, new, placed = place(np.array(rows, READING), self.blocks, self.load, self.held.__setitem__)
        return new, placed


def _brute(readings: dict[int, int]) -> dict[int, float | None]:
    out, prev = {}, None
    for seq in sorted(readings):
        out[seq] = None if prev is None else prev - readings[seq]
        prev = readings[seq]
    return out


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.integers(0, 12 << BLOCK_BITS), st.integers(0, 40).map(lambda d: 1_700_000_000 + d * 3600), min_size=1, max_size=60),
    st.randoms(use_true_random=False),
    st.integers(1, 6),
)
def test_any_arrival_order_gives_seq_order_gaps(readings, rnd, n_batches):
    # Made-up readings of one home arrive in a random order, with a resent
    # copy of some of them, cut into random batches.
    rows = [(seq, t) for seq, t in readings.items()]
    rows += [r for r in rows if rnd.random() < 0.2]
    rnd.shuffle(rows)
    cuts = sorted(rnd.sample(range(1, len(rows)), min(n_batches - 1, len(rows) - 1))) if len(rows) > 1 else []
    store, final, n_new = Store(), {}, 0
    for i, j in zip([0, *cuts], [*cuts, len(rows)]):
        new, placed = store.add(rows[i:j])
        n_new += len(new)
        for r in placed.itertuples(index=False):
            final[int(r.seq)] = None if pd.isna(r.gap) else float(r.gap)
    assert final == _brute(readings) and n_new == len(readings)


def test_half_of_a_long_history_arriving_late_is_kept():
    n = 12_000
    rows = [(i, 900 * i) for i in range(n)]
    store = Store()
    newer, _ = store.add(rows[n // 2 :])
    older, placed = store.add(rows[: n // 2])
    assert len(newer) + len(older) == n
    assert sorted(set(placed["seq"]) - set(range(n // 2))) == [n // 2]


def test_a_batch_touches_only_blocks_beside_its_readings():
    store = Store()
    store.add([(2 * i, 900 * i) for i in range(200_000)])
    for rows in ([(400_001, 5)], [(200_001, 5), (200_003, 6)], [(7, 5), (8, 5)]):
        store.add(rows)
        assert len(store.touched) <= 3


def test_state_of_day_closing_streams_does_not_grow():
    state, sizes = HomeState(), []
    for batch in range(30):
        rows = pd.DataFrame({"seq": range(batch * 100, batch * 100 + 120), "timeday": [900 * i for i in range(batch * 100, batch * 100 + 120)]})
        assert len(order_batch(rows, state)) == (120 if batch == 0 else 100)  # the first twenty are copies
        sizes.append(len(state.dumps()))
    assert max(sizes) - min(sizes) < 10


def test_busy_home_is_worked_on_in_parts(monkeypatch):
    """A large micro-batch, its rows in no order, gives the same days as one taken whole."""

    class State:
        exists, get = False, None

        def update(self, value):
            self.value = value

    r = np.random.default_rng(4)
    rows = pd.DataFrame({"home_id": 7, "seq": np.arange(3000) // 2 * 2, "timeday": np.arange(3000) // 2 * 900})
    rows = rows.assign(**{c: rows["seq"] % 9 for c in SENSORS}).iloc[r.permutation(3000)]
    sizes, found = [], []
    order = processors.order_batch
    monkeypatch.setattr(processors, "order_batch", lambda part, st: sizes.append(len(part)) or order(part, st))
    for at_once in (10_000, 101):
        monkeypatch.setattr(processors, "ROWS_AT_ONCE", at_once)
        state = State()
        days = pd.concat(processors.report_days((7,), iter([rows[:1000], rows[1000:]]), state))
        found.append((days.to_csv(), state.value))
    assert found[0] == found[1] and len(days) > 10
    assert sizes[0] == 3000 and max(sizes[1:]) == 101


def test_readings_far_apart_in_number_share_blocks():
    """Sequence numbers with large holes, as real senders have them; in order, then some late ones."""
    store, saved = Store(), []
    save = store.held.__setitem__
    store.held = type("Held", (dict,), {"__setitem__": lambda self, k, v: (saved.append(len(v)), dict.__setitem__(self, k, v))[0]})()
    rows = [(i * 20_000_000, 900 * i) for i in range(20_000)]
    store.add(rows[::2])
    assert len(saved) < 20 and max(saved) <= 1 << BLOCK_BITS
    store.add(rows[1001:1201:2])
    assert len(store.touched) <= 3
    store.add(rows)
    assert max(len(block) for block in store.held.values()) <= 1 << BLOCK_BITS
    assert sum(len(block) for block in store.held.values()) == len(rows)


def test_busy_home_is_held_about_once():
    """Made-up readings of one home in many frames; what is held besides stays small."""
    frames = [pd.DataFrame({"home_id": 7, "seq": np.arange(k, 1_000_000, 100), **{c: np.float64(k) for c in SENSORS}}) for k in range(100)]
    size = sum(frame.memory_usage(index=False).sum() for frame in frames)
    tracemalloc.start()
    rows = processors._gathered((frame.copy() for frame in frames), HomeState())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(rows["seq"]) == 1_000_000 and most < 1.7 * size
