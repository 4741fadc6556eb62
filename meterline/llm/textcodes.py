"""Vectorised word and byte codes of UTF-8 text, for use inside Arrow tasks.

Texts of an Arrow column lie end to end in one buffer, so whole batches are
split into words and hashed with array operations.  Hashes are polynomials
over random codes, modulo 2**64, kept as prefix sums: the hash of any
stretch is one subtraction and one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=U) * U(2) + U(1)
MIX = U(0xFF51AFD7ED558CCD)

ALL_BYTES = np.arange(256)
#: Bytes between words: white space only, or everything but digits, letters and non-ASCII characters.
WHITE_SPACE = (ALL_BYTES == 0x20) | ((ALL_BYTES >= 0x09) & (ALL_BYTES <= 0x0D))
NOT_ALPHANUMERIC = (ALL_BYTES < 0x80) & ~(
    ((ALL_BYTES >= 0x30) & (ALL_BYTES <= 0x39)) | ((ALL_BYTES >= 0x61) & (ALL_BYTES <= 0x7A))
)
LOWER_CASE = np.where((ALL_BYTES >= 0x41) & (ALL_BYTES <= 0x5A), ALL_BYTES + 32, ALL_BYTES).astype(np.uint8)

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1); grown by doubling and kept up to a few megabytes."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(1 << max(16, int(n - 1).bit_length()), base, U)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if len(have) <= 1 << 22:
            _powers[base] = have
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits, in place."""
    x ^= x >> U(32)
    x *= MIX
    x ^= x >> U(29)
    return x


class PrefixHashes:
    """Prefix polynomial hashes of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.size = n
        self.sums = np.zeros(n + 1, U)
        np.cumsum(codes * _power_table(BASE, n), out=self.sums[1:])
        self.inverse = _power_table(BASE_INVERSE, n + 1)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Hashes of the stretches that begin at ``starts``."""
        return mixed((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])

    def of_range(self, first: int, last: int, length: int) -> np.ndarray:
        """Hashes of the stretches that begin at first, first + 1, ..., last - 1."""
        span = self.sums[first + length : last + length] - self.sums[first:last]
        return mixed(span * self.inverse[first:last])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one more at the end); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return text, offsets - offsets[0]


def small_batches(batches: Iterator[pa.RecordBatch], text_col: str, limit: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


class Words:
    """The words of a batch of texts.

    ``starts`` and ``ends`` are byte positions in ``text``; ``first[i]`` is the
    index of text i's first word; ``codes`` are 64-bit hashes of the words.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray, lower: bool):
        raw, self.offsets = text_buffer(column)
        text = LOWER_CASE[raw] if lower else raw
        self.text = text
        inside = ~separators[text]
        edge = np.zeros(len(text) + 1, bool)
        edge[self.offsets] = True
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | edge[1:-1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.codes = PrefixHashes(BYTE_CODES[text]).of(self.starts, self.ends - self.starts)
        self.first = np.searchsorted(self.starts, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)


def gram_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive codes."""
    n = len(codes) - size + 1
    if n <= 0:
        return np.zeros(0, U)
    out = codes[:n].copy()
    for k in range(1, size):
        out *= U(BASE)
        out += codes[k : k + n]
    return mixed(out)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each position that lies in one of the stretches."""
    depth = np.bincount(starts, minlength=length + 1)[: length + 1] - np.bincount(ends, minlength=length + 1)[: length + 1]
    return np.cumsum(depth[:length]) > 0


def cut_texts(text: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> dict[str, pa.Array]:
    """The remaining bytes of each text, and the stretches removed, counted from the text's start."""
    stay = ~gone
    left = np.concatenate([[0], np.cumsum(stay)])[offsets]
    edge = np.zeros(len(text) + 1, bool)
    edge[offsets] = True
    n = len(text)
    opens = np.flatnonzero(gone & (np.concatenate([[True], stay])[:n] | edge[:n]))
    closes = np.flatnonzero(gone & (np.concatenate([stay, [True]])[1:] | edge[1:])) + 1
    base = offsets[np.searchsorted(offsets, opens, side="right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(opens - base), pa.array(closes - base)], names=["start", "end"])
    kept = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(text[stay])]
    )
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(opens, offsets).astype(np.int32)), spans)
    return {"kept": kept, "removed": lists}
