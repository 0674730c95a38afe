"""Static range asymmetric numeral coding of token ids, many lanes at a time.

Ids are dealt over lanes in turn. Each lane keeps a 64-bit state; all lanes of
a step are coded together, and the 32-bit words that they shed form one
stream. The states after coding are where decoding starts.
"""

from __future__ import annotations

import numpy as np

#: Frequencies of a table add up to two to this power.
PRECISION = 20
LANES = 4096
_FLOOR = np.uint64(1 << 31)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale counts to the fixed total, with at least one for every id that occurs."""
    total = 1 << PRECISION
    used = np.flatnonzero(counts)
    if len(used) > total:
        raise ValueError(f"at most {total} different ids fit a table, not {len(used)}")
    table = np.zeros(len(counts), np.int64)
    if len(used):
        share = counts[used] * (total - len(used)) / counts.sum()
        table[used] = 1 + np.floor(share).astype(np.int64)
        table[used[np.argmax(counts[used])]] += total - table.sum()
    return table


def encode(ids: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and final lane states of a block of ids."""
    frequency, before = table.astype(np.uint64), (np.cumsum(table) - table).astype(np.uint64)
    state = np.full(min(LANES, max(len(ids), 1)), _FLOOR)
    words = []
    for at in range((len(ids) - 1) // len(state) * len(state), -1, -len(state)) if len(ids) else ():
        step = ids[at : at + len(state)]
        x, f = state[: len(step)], frequency[step]
        full = x >= f << np.uint64(31 - PRECISION + 32)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> np.uint64(32), x)
        whole = x // f
        state[: len(step)] = (whole << np.uint64(PRECISION)) + (x - whole * f) + before[step]
    return np.concatenate([*words[::-1], np.zeros(0, np.uint32)]), state


def slots(table: np.ndarray) -> np.ndarray:
    """The id at each point of a table's range."""
    return np.repeat(np.arange(len(table), dtype=np.uint32), table)


def decode(words: np.ndarray, state: np.ndarray, n: int, table: np.ndarray, ids_at: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block."""
    frequency, before = table.astype(np.uint64), (np.cumsum(table) - table).astype(np.uint64)
    state, out, read = state.copy(), np.empty(n, np.uint32), 0
    for at in range(0, n, len(state)):
        x = state[: min(len(state), n - at)]
        place = x & np.uint64((1 << PRECISION) - 1)
        step = ids_at[place]
        x = frequency[step] * (x >> np.uint64(PRECISION)) + place - before[step]
        low = np.flatnonzero(x < _FLOOR)
        x[low] = (x[low] << np.uint64(32)) | words[read : read + len(low)]
        read += len(low)
        state[: len(x)] = x
        out[at : at + len(x)] = step
    return out
