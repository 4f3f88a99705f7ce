"""Finding stretches of text that repeat themselves, with a grammar built from the text.

A run is a longest stretch of words with period q (words q apart are equal) that
holds at least four periods and six words. Per document:

1. Every run consists of groups of five words that stand again at most a quarter
   of the run away. Stretches where some group doesn't are dropped, again and again
   until nothing changes. Ordinary prose ends here.
2. Re-Pair compresses what is left: the most frequent pair of neighbouring symbols
   becomes a new symbol. Each round replaces all pairs that are more frequent than
   the pairs they overlap with. Symbols that remain at the end are paired as they
   stand, so that one symbol covers the stretch.
3. A run crosses the border between the two halves of the smallest symbol that
   covers it. So it is enough to look there, once per symbol: a run that crosses a
   border has two whole periods on one side of it, which prefix hashes find for all
   periods at once. Hashes only propose periods; words are compared after that.
4. What is found is moved to every place where the symbol was made, and stretches
   inside a longer one of the same period are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

LEAST_WORDS, LEAST_PERIODS = 6, 4
GROUP = 5    # words; every group of a run has a copy one period before or after it
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
ODD = np.uint64(0x9E3779B97F4A7C15)


def scrambled(values: np.ndarray) -> np.ndarray:
    """64-bit hashes of integers."""
    x = values.astype(np.uint64) * ODD
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def stretches_with_copies(ids: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) outside of which no run has any word."""
    if len(ids) < LEAST_WORDS:
        return []
    hashes = scrambled(ids)
    groups = np.zeros(len(ids) - GROUP + 1, np.uint64)
    for i in range(GROUP):
        groups = groups * ODD + hashes[i:i + len(groups)]
    at = np.arange(len(groups))                   # where groups start
    stretch = np.zeros(len(at), np.int64)
    most = np.array([len(ids) // LEAST_PERIODS])  # longest possible period in each stretch
    while len(at):
        keys = scrambled(groups[at] + stretch.astype(np.uint64))
        order = np.argsort(keys, kind="stable")
        near = np.diff(at[order]) <= most[stretch[order[1:]]]
        near &= keys[order[1:]] == keys[order[:-1]]
        kept = np.zeros(len(at), bool)
        kept[order[1:]] = near
        kept[order[:-1]] |= near
        left = at[kept]
        opens = np.flatnonzero(np.diff(left, prepend=-2) != 1)
        sizes = np.diff(np.append(opens, len(left)))
        most = (sizes + GROUP - 1) // LEAST_PERIODS
        long_enough = np.repeat(sizes + GROUP - 1 >= LEAST_WORDS, sizes)
        if len(left) == len(at) and long_enough.all():
            return [(int(left[o]), int(left[o]) + int(n) + GROUP - 1) for o, n in zip(opens, sizes)]
        at, stretch = left[long_enough], np.repeat(np.arange(len(opens)), sizes)[long_enough]
    return []


def grammar(ids: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The symbols made in each round, one row per place: symbol number, start, border, end."""
    symbols, starts, size = ids, np.arange(len(ids)), int(ids.max()) + 1
    made = []
    while len(symbols) > 1:
        pairs, kind, count = np.unique(symbols[:-1] * size + symbols[1:], return_inverse=True, return_counts=True)
        if count.max() > 1:
            rank = np.empty(len(pairs), np.int64)
            rank[np.lexsort((scrambled(pairs), count))] = np.arange(len(pairs))
            # Equal pairs in a row overlap; every other one of them is taken.
            opens = np.flatnonzero(np.diff(kind, prepend=-1))
            sizes = np.diff(np.append(opens, len(kind)))
            ranks = np.concatenate(([-1], rank[kind[opens]], [-1]))
            best = (ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] > ranks[2:]) & (count[kind[opens]] > 1)
            taken = np.flatnonzero(np.repeat(best, sizes) & ((np.arange(len(kind)) - np.repeat(opens, sizes)) % 2 == 0))
        else:
            taken = np.arange(0, len(kind), 2)
        ends = np.append(starts, len(ids))
        _, number = np.unique(kind[taken], return_inverse=True)
        made.append((number, starts[taken], starts[taken + 1], ends[taken + 2]))
        symbols = symbols.copy()
        symbols[taken] = size + number
        size += int(number.max()) + 1
        symbols, starts = np.delete(symbols, taken + 1), np.delete(starts, taken + 1)
    return made


class Words:
    """Word ids with what is needed to compare stretches of them."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(ids), ODD))), dtype=np.uint64)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(scrambled(ids) * self.powers[:-1], dtype=np.uint64)))

    def doubled(self, start, middle, end) -> np.ndarray:
        """Whether the words from start to middle seem equal to those from middle to end."""
        return (self.sums[middle] - self.sums[start]) * self.powers[middle - start] == self.sums[end] - self.sums[middle]

    def runs_across(self, start: int, border: int, end: int) -> list[tuple[int, int, int]]:
        """Runs of the stretch from start to end that cross the border: start, end and period."""
        periods = np.arange(1, (end - start) // LEAST_PERIODS + 1)
        after, before = periods[:(end - border) // 2], periods[:(border - start) // 2]
        after = after[self.doubled(border, border + after, border + 2 * after)]
        before = before[self.doubled(border - 2 * before, border - before, border)]
        found = []
        for doubles, side in ((after, 1), (before, -1)):
            while len(doubles):
                q = int(doubles[0])
                differ = np.flatnonzero(self.ids[start:end - q] != self.ids[start + q:end]) + start
                i = int(np.searchsorted(differ, border if side > 0 else border - 2 * q))
                low = int(differ[i - 1]) + 1 if i else start
                high = (int(differ[i]) if i < len(differ) else end - q) + q
                if high - low >= max(LEAST_WORDS, LEAST_PERIODS * q) and low < border < high:
                    found.append((low, high, q))
                # Doubles inside a stretch of period q have no longer smallest period.
                reach = high - border if side > 0 else border - low
                doubles = doubles[(doubles > q) & (2 * doubles > reach)]
        return found


def runs_of(ids: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word ids, by start and period: rows of start, length and period."""
    found = []
    for first, last in stretches_with_copies(ids):
        part = np.unique(ids[first:last], return_inverse=True)[1].astype(np.int64)
        words = Words(part)
        for number, starts, borders, ends in grammar(part):
            _, one = np.unique(number, return_index=True)
            one = one[ends[one] - starts[one] >= LEAST_WORDS]
            for start, border, end, symbol in zip(*(x[one].tolist() for x in (starts, borders, ends, number))):
                for low, high, q in words.runs_across(start, border, end):
                    places = starts[number == symbol] + (first + low - start)
                    found.append(np.stack([places, np.full_like(places, high - low), np.full_like(places, q)], axis=1))
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.concatenate(found)
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    # Ends grow from one period to the next, so that one running maximum serves them all.
    ends = runs[:, 0] + runs[:, 1] + runs[:, 2] * (len(ids) + 1)
    longest = np.concatenate(([-1], np.maximum.accumulate(ends)[:-1]))
    runs = runs[ends > longest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_and_rest(text: str | None) -> tuple[np.ndarray, bytes]:
    """The runs of a text, and its words without what repeats the first period of a run."""
    words = (text or "").encode().split()
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    runs = runs_of(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return runs, b" ".join(words)


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """Adds ``runs`` (start, length and period in words, by start) and ``collapsed``.

    ``collapsed`` holds the words joined by single spaces, each run cut down to its
    first period. A null or empty text has no runs and collapses to an empty one.
    Other columns stay, except for any that have these two names.
    """
    others = docs.drop("runs", "collapsed")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs_and_rest(text) for text in batch.column("text").to_pylist()]
            runs = pa.array([[dict(zip(RUN.names, run)) for run in runs.tolist()] for runs, _ in found], pa.list_(RUN))
            rest = pa.array([rest.decode() for _, rest in found], pa.string())
            yield batch.append_column("runs", runs).append_column("collapsed", rest)
    schema = T.StructType([*others.schema.fields, T.StructField("runs", from_arrow_type(pa.list_(RUN))), T.StructField("collapsed", T.StringType())])
    return others.mapInArrow(search, schema)


def most_repeated(runs: Column) -> Column:
    """The run with the most periods; ties go to the earliest start, then to the shortest period. Null if there is none."""
    def better(a, b):
        across = a["length"] * b["period"] - b["length"] * a["period"]    # exact, unlike a division
        return (across > 0) | ((across == 0) & ((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))))
    return F.aggregate(runs, F.get(runs, 0), lambda best, run: F.when(better(run, best), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the most repeated one, and checksums of all runs and of the collapsed text."""
    found = with_periodic_runs(docs).select("doc_id", "runs", "collapsed", most_repeated(F.col("runs")).alias("top"))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(F.expr("1000 * top.length div top.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
