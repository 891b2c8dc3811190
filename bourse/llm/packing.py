"""Pack token sequences of a fixed length by fitting length patterns to the histogram.

The lengths of all pieces are counted into a histogram, which has at most
one entry per length up to the capacity, however large the corpus. Patterns
of a few lengths that fill a sequence exactly are enumerated, and
non-negative least squares finds how often to repeat each so that together
they use up the histogram. The counts are rounded down, and what is left
over is packed by best fit, longest first. The plan says for each length
which sequences take its first, second, ... piece, so placing the pieces
is a numbering and a join with the plan.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.numbering import with_number
from bourse.llm.scratch import stored


def length_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Patterns of one to four of the given lengths that sum to ``capacity``.

    ``lengths`` ascends. One row per pattern, padded with -1, holding indices
    into ``lengths``. Each length is combined with itself and with a spread
    of others, and the last place takes the length that fills the sequence.
    """
    at = np.full(capacity + 1, -1)
    at[lengths] = np.arange(len(lengths))
    spread = np.unique(np.linspace(0, len(lengths) - 1, 6).astype(int))
    found = []
    every = np.arange(len(lengths))
    if at[capacity] >= 0:
        found.append([[at[capacity], -1, -1, -1]])
    seconds = [None, every, *(np.full(len(lengths), s) for s in spread)]
    for second in seconds:
        for third in [None] if second is None else [None, *(np.full(len(lengths), s) for s in spread[:3])]:
            parts = [p for p in (every, second, third) if p is not None]
            rest = capacity - sum(lengths[p] for p in parts)
            fits = (rest > 0) & (at[np.maximum(rest, 0)] >= 0)
            rows = np.full((int(fits.sum()), 4), -1)
            for column, part in enumerate([*parts, at[np.maximum(rest, 0)]]):
                rows[:, column] = part[fits]
            found.append(rows)
    return np.unique(np.sort(np.concatenate([np.asarray(f, int) for f in found]), axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative repeat counts x that minimise |A x - counts|, A counting lengths per pattern.

    Accelerated projected gradient; A is never built, as each of its columns
    has at most four entries.
    """
    used = patterns >= 0
    items, owner = patterns[used], np.nonzero(used)[0]
    per_length = np.bincount(items, minlength=len(counts))
    # The largest eigenvalue of A'A is at most the largest row sum times the largest column sum.
    rate = 1.0 / max(1, 4 * per_length.max(initial=1))
    x = np.zeros(len(patterns))
    ahead, pace = x, 1.0
    for _ in range(steps):
        short = np.bincount(items, ahead[owner], len(counts)) - counts
        new = np.maximum(0, ahead - rate * np.bincount(owner, short[items], len(patterns)))
        faster = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = new + (pace - 1) / faster * (new - x)
        x, pace = new, faster
    return x


def best_fit_residual(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, over ``left`` (length -> count); returns (lengths, repeats).

    Sequences with the same content are handled together, so the effort
    depends on the number of different lengths, not of pieces.
    """
    open_by_free: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    frees = np.zeros(capacity + 1, bool)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            fitting = np.flatnonzero(frees[length:])
            if len(fitting):
                free = int(fitting[0]) + length
                content, repeats = open_by_free[free].pop()
                frees[free] = bool(open_by_free[free])
                each = min(free // length, max(1, count // repeats))
                taken = min(repeats, count)
                if taken < repeats:
                    open_by_free[free].append((content, repeats - taken))
                    frees[free] = True
            else:
                free, content = capacity, ()
                each = min(capacity // length, count)
                taken = count // each
            count -= taken * each
            rest = free - each * length
            open_by_free[rest].append((content + (length,) * each, taken))
            frees[rest] = True
    return [group for groups in open_by_free.values() for group in groups]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequence contents for a histogram of lengths: (lengths in order, repeats)."""
    left = {n: c for n, c in histogram.items() if c > 0}
    if not left:
        return []
    lengths = np.array(sorted(left))
    patterns = length_patterns(lengths, capacity)
    plan = []
    if len(patterns):
        x = fit_repeats(patterns, np.array([left[n] for n in lengths], float))
        for k in np.argsort(-x, kind="stable"):
            if x[k] < 1:
                break
            content = tuple(int(lengths[i]) for i in patterns[k][::-1] if i >= 0)
            repeats = min(int(x[k]), *(left[n] // content.count(n) for n in content))
            if repeats:
                plan.append((content, repeats))
                for n in content:
                    left[n] -= repeats
    return plan + best_fit_residual({n: c for n, c in left.items() if c}, capacity)


def plan_slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first number, end number, first sequence, offset) of a plan.

    The pieces of a length with numbers from the first up to before the end
    go to consecutive sequences from the first sequence on, at the offset.
    """
    slots, given, sequence = [], defaultdict(int), 0
    for content, repeats in plan:
        offset = 0
        for length in content:
            slots.append((length, given[length], given[length] + repeats, sequence, offset))
            given[length] += repeats
            offset += length
        sequence += repeats
    return slots


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Needs the columns doc_id, piece and length; every other column is
    carried along, but sequence_id and offset are replaced. The lengths of the pieces in a sequence sum to at most
    ``capacity``, and offsets leave no gaps. No pieces give an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = stored(pieces, "pieces")
    # One row per length, so at most ``capacity`` rows, whatever the number of pieces.
    histogram = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan_slots(plan_sequences(histogram, capacity)),
        "_length long, _first long, _end long, _sequence long, offset long")
    numbered = with_number(rows, "length", ["doc_id", "piece"], "_number")
    placed = numbered.join(F.broadcast(slots), (F.col("length") == F.col("_length"))
                           & (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end")))
    return placed.select(*pieces.columns, (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"),
                         "offset")
