"""Periodic runs in texts: stretches of words that repeat with a fixed period.

A run is a stretch of consecutive words with smallest period q, at least two
periods and ``MIN_WORDS`` words long, that no neighbouring word extends while
keeping the period.  Looping generators, pasted tables and stuck crawlers
leave such runs; ``collapsed`` keeps the first period of each.

The search works on a grammar of the word ids.  Re-Pair replaces the most
frequent pairs of neighbouring symbols by new ones until no pair repeats; pairs that do
not touch are replaced in the same pass.  What is left of a text is halved
down to single symbols.  Every run crosses the middle of some symbol or half,
so those are the only places searched, each symbol once however often it
occurs.  Its runs are then translated to all its places in the text, and only
those that cannot be extended there are kept.

All steps work on the word arrays of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelake.llm.corpus import whole_text

MIN_WORDS = 12
# Characters of texts searched together; a longer text is searched by itself.
TOGETHER = 1 << 21
# Pairs of places compared at once.
PAIRS = 1 << 20

RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, n_words bigint, collapsed string"


class _Ids(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _gram_ids(x: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Equal numbers for equal runs of ``size`` words of one text; -1 at its end."""
    ids = x
    for k in range(1, size):
        follows = np.full(len(x), -1)
        follows[: len(x) - k] = x[k:]
        ids = np.unique(ids * (x.max() + 2) + follows + 1, return_inverse=True)[1]
    return np.where(np.arange(len(x)) + size <= ends, ids, -1)


def _repeating_texts(x: np.ndarray, text: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which texts hold some run of ``size`` words twice (hashes may add a few)."""
    word = (x.astype("uint64") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    word ^= word >> np.uint64(29)
    n = len(x) - size + 1
    if n < 2:
        return np.empty(0, "int64")
    grams = text[:n].astype("uint64") * np.uint64(0xD6E8FEB86659FD93)
    for k in range(size):
        grams = (grams + word[k : k + n]) * np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(31)
    whole = np.arange(n) + size <= ends[:n]
    grams, text = grams[whole], text[:n][whole]
    ordered = np.sort(grams)
    return np.unique(text[np.isin(grams, ordered[1:][ordered[1:] == ordered[:-1]])])


def _replaceable(weight: np.ndarray) -> np.ndarray:
    """Places whose pair outweighs both neighbours; every second one where equal pairs overlap."""
    first = np.flatnonzero(np.r_[True, weight[1:] != weight[:-1]])
    block = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(weight)]))
    tops = weight[first]
    around = np.r_[-1, tops, -1]
    peak = (tops > around[:-2]) & (tops > around[2:])
    return peak[block] & ((np.arange(len(weight)) - first[block]) % 2 == 0)


def repair(x: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Re-Pair grammar of texts laid end to end.

    ``ends`` holds the end of each word's text.  Returns the symbols left,
    where each begins, and per pass the first new symbol with arrays of one
    occurrence of each: its begin, middle, end, left and right symbol.
    """
    symbols, at, passes = x, np.arange(len(x)), []
    free = int(x.max()) + 1 if len(x) else 0
    while len(symbols) > 1:
        inside = np.flatnonzero(at[1:] < ends[at[:-1]])
        kinds, kind, count = np.unique(
            symbols[inside] * free + symbols[inside + 1], return_inverse=True, return_counts=True)
        if not (count > 1).any():
            break
        rank = np.empty(len(kinds), "int64")
        rank[np.argsort(count, kind="stable")] = np.arange(len(kinds))
        weight = np.full(len(symbols) - 1, -1)
        weight[inside] = np.where(count > 1, rank, -1)[kind]
        taken = np.flatnonzero(_replaceable(weight))
        used, example, new = np.unique(weight[taken], return_index=True, return_inverse=True)
        one, limits = taken[example], np.r_[at, len(x)]
        passes.append((free, at[one], at[one + 1], limits[one + 2], symbols[one], symbols[one + 1]))
        symbols = symbols.copy()
        symbols[taken] = free + new
        symbols, at = np.delete(symbols, taken + 1), np.delete(at, taken + 1)
        free += len(used)
    return symbols, at, passes


def _halves(at: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Begin, middle and end of the stretches that halve each text down to symbols."""
    first = np.flatnonzero(np.r_[True, at[1:] == ends[at[:-1]]]) if len(at) else np.empty(0, "int64")
    low, high, limits = first, np.r_[first[1:], len(at)], np.r_[at, len(ends)]
    while len(low := low[(wide := high - low > 1)]):
        high = high[wide]
        middle = (low + high) // 2
        yield np.stack([limits[low], limits[middle], limits[high]])
        low, high = np.r_[low, middle], np.r_[middle, high]


class Stretches:
    """Compares stretches of words by fingerprints kept for every prefix.

    Two remainders of about 31 bits each tell stretches apart.
    """

    PRIMES = (2_147_483_629, 2_147_483_587)
    BASE = 1_103_515_245

    def __init__(self, x: np.ndarray):
        self.x = x
        self.sums = []
        for prime in self.PRIMES:
            powers = np.ones(len(x) + 1, "int64")
            done = 1
            while done <= len(x):
                more = powers[done : 2 * done]
                more[:] = powers[: len(more)] * (powers[done - 1] * self.BASE % prime) % prime
                done *= 2
            terms = (x * 48_271 + 11) % prime * powers[:-1] % prime
            self.sums.append((prime, powers, np.r_[0, np.cumsum(terms) % prime]))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``a`` on are those from ``b`` on, a < b."""
        same = np.ones(len(a), bool)
        for prime, powers, sums in self.sums:
            same &= (sums[a + length] - sums[a]) % prime * powers[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def alike(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from places ``a < b`` on, up to ``room``, going by ``step`` 1 or -1."""
        length = np.zeros(len(a), "int64")
        live = np.flatnonzero(room > 0)
        # Most places differ within a few words.
        for ahead in range(8):
            live = live[self.x[a[live] + step * ahead] == self.x[b[live] + step * ahead]]
            length[live] += 1
            live = live[room[live] > ahead + 1]
        low, high = length[live], room[live]
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = 0 if step > 0 else middle - 1
            same = self.equal(a[live] - back, b[live] - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        length[live] = low
        return length


def _crossing(x: Stretches, grams: np.ndarray, size: int, nodes: np.ndarray, least: int) -> np.ndarray:
    """Runs that cross the middle of a node, inside it: node, start, end, period.

    In a run at least ``2 * size`` words agree with those one period on.  That
    stretch touches the middle, so ``size`` words before or after the middle
    occur again one period away.
    """
    order = np.argsort(grams, kind="stable")
    order = order[grams[order] >= 0]
    n = len(grams) + 1
    keys = grams[order] * n + order
    found = [np.empty((4, 0), "int64")]
    low, middle, high = nodes
    for shift in (0, size):
        asks = np.flatnonzero((middle - shift >= low) & (middle - shift + size <= high))
        place = middle[asks] - shift
        asks, place = asks[grams[place] >= 0], place[grams[place] >= 0]
        begin = np.searchsorted(keys, grams[place] * n + low[asks])
        count = np.searchsorted(keys, grams[place] * n + high[asks] - size, side="right") - begin
        total = np.cumsum(count)
        start = 0
        while start < len(asks):
            stop = max(start + 1, np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, side="right"))
            part = slice(start, stop)
            each = np.repeat(np.arange(start, stop), count[part])
            nth = np.arange(len(each)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
            other, node = order[begin[each] + nth] + shift, asks[each]
            a, b = np.minimum(other, middle[node]), np.maximum(other, middle[node])
            fits = (a < b) & (2 * (b - a) <= high[node] - low[node])
            a, b, node = a[fits], b[fits], node[fits]
            after = x.alike(a, b, high[node] - b, 1)
            before = x.alike(a - 1, b - 1, a - low[node], -1)
            length = b - a + after + before
            runs = (length >= least) & (length >= 2 * (b - a))
            found.append(np.stack([node, a - before, b + after, b - a])[:, runs])
            start = stop
    return np.concatenate(found, axis=1)


def _translated(symbols: np.ndarray, at: np.ndarray, passes: list[tuple], runs: np.ndarray) -> np.ndarray:
    """Runs of grammar symbols at every place where the symbol occurs: start, end, period."""
    runs = runs[:, np.argsort(runs[0], kind="stable")]
    found, above = [np.empty((3, 0), "int64")], sum(len(p[1]) for p in passes)
    for free, low, middle, _, left, right in reversed(passes):
        above -= len(low)
        mine = symbols >= free
        symbol, place = symbols[mine] - free, at[mine]
        symbols = np.r_[symbols[~mine], left[symbol], right[symbol]]
        at = np.r_[at[~mine], place, place + (middle - low)[symbol]]
        begin = np.searchsorted(runs[0], symbol + above)
        count = np.searchsorted(runs[0], symbol + above, side="right") - begin
        each = np.repeat(np.arange(len(symbol)), count)
        run = runs[1:, begin[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)]
        moved = place[each] - low[symbol[each]]
        found.append(np.stack([run[0] + moved, run[1] + moved, run[2]]))
    return np.concatenate(found, axis=1)


def find_runs(x: np.ndarray, ends: np.ndarray, least: int = MIN_WORDS) -> np.ndarray:
    """All runs of texts laid end to end, as columns ``start, end, period``.

    ``x`` holds word ids and ``ends`` the end of each word's text.
    """
    if not len(x):
        return np.empty((3, 0), "int64")
    starts = np.r_[0, ends[:-1]]
    starts = np.maximum.accumulate(np.where(np.r_[True, ends[1:] != ends[:-1]], starts, 0))
    x = np.unique(starts * (int(x.max()) + 1) + x, return_inverse=True)[1]
    size = max(1, -(-least // 4))
    grams = _gram_ids(x, ends, size)
    symbols, at, passes = repair(x, ends)
    rules = np.concatenate([np.empty((3, 0), "int64"), *(np.stack(p[1:4]) for p in passes)], axis=1)
    stretches = Stretches(x)
    runs = [_translated(symbols, at, passes, _crossing(stretches, grams, size, rules, least))]
    runs += [_crossing(stretches, grams, size, nodes, least)[1:] for nodes in _halves(at, ends)]
    start, end, period = np.concatenate(runs, axis=1)
    # A run that goes on beyond its symbol was also found whole, at a middle higher up.
    grows = (start > starts[start]) & (x[start - 1] == x[start - 1 + period])
    grows |= (end < ends[start]) & (x[np.minimum(end, len(x) - 1)] == x[end - period])
    start, end, period = start[~grows], end[~grows], period[~grows]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The smallest period comes first; its multiples cover the same stretch.
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    order = np.lexsort((period[first], start[first]))
    return np.stack([start, end, period])[:, first][:, order]


def _search(texts: list[str], least: int) -> Iterator[tuple[list[dict], int, str]]:
    """Runs, number of words and collapsed text of every text."""
    words = [t.encode().split() for t in texts]
    sizes = np.array([len(w) for w in words], dtype="int64")
    ids = _Ids()
    x = np.fromiter(map(ids.__getitem__, chain.from_iterable(words)), "int64", sizes.sum())
    text, last = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes)
    chosen = _repeating_texts(x, text, last[text], -(-least // 2))
    part = np.isin(text, chosen)
    last = np.cumsum(sizes[chosen])
    runs = find_runs(x[part], np.repeat(last, sizes[chosen]), least)
    owner = np.searchsorted(last, runs[0], side="right")
    cuts = dict(zip(chosen.tolist(), np.split(runs, np.searchsorted(owner, np.arange(1, len(chosen))), axis=1)))
    begins = dict(zip(chosen.tolist(), last - sizes[chosen]))
    for number, own in enumerate(words):
        start, end, period = cuts.get(number, np.empty((3, 0), "int64")) - np.array([[1], [1], [0]]) * begins.get(number, 0)
        if len(start):
            edges = np.zeros(len(own) + 1, "int64")
            np.add.at(edges, start + period, 1)
            np.add.at(edges, end, -1)
            kept = np.cumsum(edges[:-1]) == 0
            own = [w for w, k in zip(own, kept.tolist()) if k]
        found = [{"start": s, "length": e - s, "period": p} for s, e, p in zip(start.tolist(), end.tolist(), period.tolist())]
        yield found, int(sizes[number]), b" ".join(own).decode()


def periodic_runs(text: Column, least: int = MIN_WORDS) -> Column:
    """A text's runs, number of words and collapsed text, as one struct.

    ``runs`` are ordered by start, then period; start and length count words
    from 0.  ``collapsed`` is the text's words joined by single spaces,
    without those that any run holds after its first period.  NULL and texts
    without words have no runs and an empty collapsed text.
    """

    @F.pandas_udf(RUNS)
    def search(texts: pd.Series) -> pd.DataFrame:
        part = np.cumsum(texts.str.len()) // TOGETHER
        found = [row for _, some in texts.groupby(part.to_numpy()) for row in _search(some.tolist(), least)]
        return pd.DataFrame(found, columns=["runs", "n_words", "collapsed"])

    return search(whole_text(text))
