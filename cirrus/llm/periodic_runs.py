"""Word sequences that repeat with a fixed period, as loops in generated or broken texts do.

A run is a stretch of words with smallest period q that no neighbouring word extends. Runs are
found through suffix trees: every run holds a Lyndon word of length q, followed by its
repetition, and the longest Lyndon word at each place ends before the next suffix that is
smaller (or, in the opposite order, greater). Common extensions of the two places to the right
and to the left, each the depth of a lowest common ancestor in the tree of the words or of
their reversal, give the run's ends.
"""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cirrus.llm.common import text_bytes, with_computed

SHORTEST = 6
"""Fewest words of a run."""

REPEATS = 4
"""Fewest periods of a run; `candidate_stretches` relies on four."""

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of small integers, with common extensions in constant time."""

    def __init__(self, symbols: list[int]):
        self.rank, between = self._toured(*self._built([*symbols, -1]))
        # Row k holds the least depth among 2**k entries of the tour from each place on.
        self.least = [between]
        while 2 ** len(self.least) <= len(between):
            half = 2 ** (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def _built(symbols: list[int]) -> tuple[int, list[int], list[dict[int, int]]]:
        """Number of leaves, and per inner node the length of the edge to it and its children.

        Children are kept by first symbol: the number of an inner node, or, for a leaf, the
        complement of the place where the edge to it begins.
        """
        starts, ends, links, children = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for at, symbol in enumerate(symbols):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                below = children[node]
                child = below.get(symbols[edge])
                if child is None:
                    below[symbols[edge]] = ~at
                    inner = node
                else:
                    if child < 0:
                        first = ~child
                    else:
                        first = starts[child]
                        size = ends[child] - first
                        if length >= size:
                            edge, length, node = edge + size, length - size, child
                            continue
                    middle = first + length
                    if symbols[middle] == symbol:
                        length += 1
                        if unlinked:
                            links[unlinked] = node
                        break
                    below[symbols[edge]] = inner = len(starts)
                    starts.append(first)
                    ends.append(middle)
                    links.append(0)
                    if child < 0:
                        children.append({symbols[middle]: ~middle, symbol: ~at})
                    else:
                        starts[child] = middle
                        children.append({symbols[middle]: child, symbol: ~at})
                if unlinked:
                    links[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        return len(symbols), [end - start for start, end in zip(starts, ends)], children

    @staticmethod
    def _toured(size: int, lengths: list[int], children: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each suffix, and the depth of the lowest common ancestor of leaves next to each other.

        An Euler tour passes the latter between the two leaves, at its least depth there.
        """
        suffixes, between = [], []
        waiting = [(0, 0)]
        while waiting:
            node, above = waiting.pop()
            if node < 0:
                suffixes.append(~node - above)
                between.append(waiting[-1][1] if waiting else 0)
            else:
                below, depth = children[node], above + lengths[node]
                waiting += [(below[symbol], depth) for symbol in sorted(below, reverse=True)]
        rank = np.empty(size, np.int64)
        rank[suffixes] = np.arange(size)
        return rank, np.array(between[:-1], np.int32)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common beginning of the suffixes at `a` and `b`, pair by pair."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            these = level == k
            found[these] = np.minimum(self.least[k][low[these]], self.least[k][high[these] - 2**k])
        return found


def _lyndon_roots(rank: list[int]) -> list[tuple[int, int]]:
    """Start and end of the longest Lyndon word at each place, in both orders of the symbols."""
    found = []
    for sign in (1, -1):
        open_at: list[int] = []
        for at, value in enumerate(rank):
            while open_at and sign * rank[open_at[-1]] > sign * value:
                found.append((open_at.pop(), at))
            open_at.append(at)
    return found


def runs_in(symbols: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a sequence, in no order."""
    tree = SuffixTree(symbols)
    roots = np.array(_lyndon_roots(tree.rank[: len(symbols)].tolist()), np.int64).reshape(-1, 2)
    first, period = roots[:, 0], roots[:, 1] - roots[:, 0]
    right = tree.common(first, roots[:, 1])
    # The first root of a run begins within its first period, so the rest must lie to the right.
    long = right > (REPEATS - 2) * period
    leftmost: dict[tuple[int, int], int] = {}
    for at, q, more in zip(first[long].tolist(), period[long].tolist(), right[long].tolist()):
        run = (q, at + q + more)
        leftmost[run] = min(at, leftmost.get(run, at))
    if not leftmost:
        return []
    first = np.array(list(leftmost.values()))
    period, end = np.array(list(leftmost)).T
    # To the left a run goes on for less than a period. In the reversal of these words, the
    # word before place i stands at high - i.
    low, high = max(0, int((first - period).min())), int((first + period).max())
    left = SuffixTree(symbols[low:high][::-1]).common(high - first, high - first - period)
    length = end - first + left
    long = length >= np.maximum(SHORTEST, REPEATS * period)
    return list(zip((first - left)[long].tolist(), length[long].tolist(), period[long].tolist()))


def candidate_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Start and end of the stretches that can hold runs; each run lies within one.

    In a run of at least four periods and six words, every three neighbouring words occur at
    least three times. All other places are left out before trees are built.
    """
    triples = list(zip(words, words[1:], words[2:]))
    times = Counter(triples)
    if len(triples) < len(times) + 2:
        return []
    found, at = [], 0
    for often, group in groupby(triples, lambda x: times[x] >= 3):
        count = sum(1 for _ in group)
        if often and count >= SHORTEST - 2:
            found.append((at, at + count + 2))
        at += count
    return found


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of a text, by start, then period."""
    found = []
    for start, end in candidate_stretches(words):
        numbers: dict[bytes, int] = {}
        symbols = [numbers.setdefault(word, len(numbers)) for word in words[start:end]]
        found += [(start + at, length, period) for at, length, period in runs_in(symbols)]
    return sorted(found, key=lambda x: (x[0], x[2]))


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def with_periodic_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """`docs` with the runs of each text and the text without their repetitions.

    Words are what ASCII white space separates, numbered from 0. `runs` lists start, length and
    period of every run of at least SHORTEST words and REPEATS periods, by start, then period.
    `collapsed` joins by one space the words that no run holds after its first period. A null,
    empty or blank text has no runs and an empty `collapsed`. The two columns replace input
    columns of their names; other columns, repeated rows and null ids stay as they are. Each text
    is handled whole, in memory that grows with its longest repetitive stretch.
    """

    def start():
        def compute(column: pa.Array) -> list:
            all_runs, texts = [], []
            for text in text_bytes(column):
                words = text.split()
                runs = periodic_runs(words)
                all_runs.append(runs)
                texts.append(b" ".join(collapsed(words, runs) if runs else words).decode())
            return [all_runs, texts]

        return compute

    fields = [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]
    return with_computed(docs, text_column, fields, start)
