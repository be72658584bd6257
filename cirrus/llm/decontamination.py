"""Benchmark passages in training documents, found in suffix arrays of the documents.

Each batch of documents is a shard with its own suffix array over words. Every suffix of every
benchmark item is searched in it by bisection, which gives all places of its first words and,
from there, the longest verbatim matches. Stretches of words that no item uses cannot match
and are left out of the array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cirrus.llm.common import text_bytes, where_computed, with_computed

WINDOW = 10
"""Words in a row that make an overlap; a shorter item must occur whole."""

BLOCK_CHARS = 20_000_000
"""Characters of benchmark text that are searched at once; a larger benchmark takes more passes."""

PAIRS = 2_000_000
"""Pairs of a place and an item position that are extended at once, about."""

_LETTERS = bytes(
    x + 32 if 65 <= x <= 90 else x if 48 <= x <= 57 or 97 <= x <= 122 or x >= 128 else 32 for x in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z in lower case."""
    return text.translate(_LETTERS).split()


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of `text`, ordered by the `depth` numbers from there at least (prefix doubling)."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        after = np.zeros_like(rank)
        after[: max(0, len(rank) - step)] = rank[step:]
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        step *= 2
        if step >= depth:
            return order
        changed = np.concatenate([[True], np.diff(key[order]) != 0])
        rank[order] = np.cumsum(changed)
        if changed.all():
            return order


class Benchmark:
    """Coded words of the items and the distinct windows that count as overlaps."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.codes: dict[bytes, int] = {}
        coded = [(i, [self.codes.setdefault(w, len(self.codes) + 1) for w in words_of(text)]) for i, text in items]
        coded = [(i, words) for i, words in coded if words]
        rows, owners, starts = [], [], []
        text: list[int] = []
        for item, words in coded:
            for at in range(max(1, len(words) - WINDOW + 1)):
                window = words[at : at + WINDOW]
                rows.append(window + [0] * (WINDOW - len(window)))
                owners.append(item)
                starts.append(len(text) + at)
            text += [*words, 0]
        self.text = np.array([*text, 0], np.int64)
        table = np.array(rows, np.int64).reshape(-1, WINDOW)
        self.windows, of = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(axis=1)
        order = np.argsort(of.ravel(), kind="stable")
        self.owners = np.array(owners, np.int64)[order]
        self.starts = np.array(starts, np.int64)[order]
        self.owned = np.concatenate([[0], np.cumsum(np.bincount(of.ravel(), minlength=len(self.windows)))]).astype(np.int64)

    def _bound(self, text: np.ndarray, suffixes: np.ndarray, after: bool) -> np.ndarray:
        """For each window, how many suffixes lie before it (`after`: or begin with it)."""
        low, high = np.zeros(len(self.windows), np.int64), np.full(len(self.windows), len(suffixes))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            less = np.full(len(open_), after)
            same = np.arange(len(open_))
            for d in range(WINDOW):
                same = same[self.lengths[open_[same]] > d]
                if not same.size:
                    break
                a, b = text[suffixes[middle[same]] + d], self.windows[open_[same], d]
                less[same[a != b]] = (a < b)[a != b]
                same = same[a == b]
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        return low

    def _extended(self, text: np.ndarray, place: np.ndarray, window: np.ndarray) -> np.ndarray:
        """The matches that begin at the places, with every item position that has the window:
        rows of place, item and length."""
        count = self.owned[window + 1] - self.owned[window]
        at = np.repeat(place, count)
        length = np.repeat(self.lengths[window], count)
        owner = np.arange(count.sum()) + np.repeat(self.owned[window] - np.cumsum(count) + count, count)
        own = self.starts[owner]
        begins = (at == 0) | (own == 0) | (text[at - 1] != self.text[own - 1]) | (text[at - 1] == 0)
        at, length, owner, own = at[begins], length[begins], owner[begins], own[begins]
        grows = np.arange(len(at))
        while grows.size:
            a = text[np.minimum(at[grows] + length[grows], len(text) - 1)]
            grows = grows[(a != 0) & (a == self.text[own[grows] + length[grows]])]
            length[grows] += 1
        return np.stack([at, self.owners[owner], length], axis=1)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All places of all windows in coded words: positions and windows; and the longest matches
        of each item, none within another: rows of position, item and length."""
        none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 3), np.int64)
        if not len(self.windows):
            return none
        ends = np.flatnonzero(np.concatenate([text, [0]]) == 0)
        known = np.diff(np.concatenate([[-1], ends])) - 1
        parts = [(end - n, end) for end, n in zip(ends[known >= self.lengths.min()], known[known >= self.lengths.min()], strict=True)]
        if not parts:
            return none
        at = np.concatenate([np.arange(a, b + 1) for a, b in parts])
        short = np.concatenate([text, np.zeros(WINDOW + 1, np.int64)])[at]
        order = suffix_array(short, WINDOW)
        short = np.concatenate([short, np.zeros(WINDOW, np.int64)])
        low, high = self._bound(short, order, False), self._bound(short, order, True)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = order[np.repeat(low, count) + inside]
        pairs = np.cumsum(self.owned[window + 1] - self.owned[window])
        cuts = np.searchsorted(pairs, np.arange(PAIRS, pairs[-1], PAIRS)) if len(pairs) else []
        matches = np.concatenate([self._extended(short, *x) for x in zip(np.split(place, cuts), np.split(window, cuts), strict=True)])
        matches = matches[np.lexsort((-matches[:, 2], matches[:, 0], matches[:, 1]))]
        # In order of item and place, a match within another ends no later than one before it.
        ends = matches[:, 0] + matches[:, 2] + np.unique(matches[:, 1], return_inverse=True)[1] * (len(short) + 1)
        longest = matches[ends > np.concatenate([[0], np.maximum.accumulate(ends)[:-1]])] if len(ends) else matches
        longest[:, 0] = at[longest[:, 0]]
        return at[place], window, longest


def _overlaps(benchmark: Benchmark, texts: list[bytes]) -> list[list]:
    """Per text: number of words, hit word positions, ids of the items, longest matches."""
    code, coded, sizes = benchmark.codes.get, [], []
    for text in texts:
        words = words_of(text)
        coded.append(np.fromiter([code(w, 0) for w in words] + [0], np.int64, len(words) + 1))
        sizes.append(len(words))
    starts = np.concatenate([[0], np.cumsum([n + 1 for n in sizes])])
    place, window, longest = benchmark.search(np.concatenate(coded) if coded else np.empty(0, np.int64))
    doc = np.searchsorted(starts, place, "right") - 1
    hits: list[list] = [[] for _ in texts]
    items: list[list] = [[] for _ in texts]
    matches: list[list] = [[] for _ in texts]
    order = np.argsort(doc, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(doc[order])) + 1) if len(order) else []:
        own = doc[part[0]]
        spans = [np.arange(p, p + n) for p, n in zip(place[part] - starts[own], benchmark.lengths[window[part]], strict=True)]
        hits[own] = np.unique(np.concatenate(spans)).tolist()
        found = np.unique(window[part])
        items[own] = np.unique(np.concatenate([benchmark.owners[benchmark.owned[w] : benchmark.owned[w + 1]] for w in found])).tolist()
    for own, (p, item, n) in zip((np.searchsorted(starts, longest[:, 0], "right") - 1).tolist(), longest.tolist(), strict=True):
        matches[own].append({"item_id": item, "first": p - int(starts[own]), "words": n})
    return [sizes, hits, items, matches]


MATCH = StructType([StructField("item_id", LongType()), StructField("first", LongType()), StructField("words", LongType())])


def with_overlaps(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """`docs` with its overlaps with the texts of `benchmark` (`item_id`, `text`).

    An overlap is WINDOW consecutive words of an item, or all words of a shorter item. Adds
    `n_words`, `n_hit` (words inside an overlap), `items` (ids of the items with an overlap,
    ascending) and `matches` (longest verbatim matches with each item: item, first word, number of words).
    Null or wordless texts and items have no overlap; items without an id are not searched.
    These columns replace input columns of their names.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-size // BLOCK_CHARS))
    spark = docs.sparkSession
    for i in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i) if passes > 1 else items
        searched = spark.sparkContext.broadcast(Benchmark([(x[0], x[1].encode()) for x in block.collect()]))  # about BLOCK_CHARS

        def start(searched=searched):
            return lambda column: _overlaps(searched.value, text_bytes(column))

        fields = [
            StructField("n_words", LongType()),
            StructField(f"_hits_{i}", ArrayType(LongType())),
            StructField(f"_items_{i}", ArrayType(LongType())),
            StructField(f"_matches_{i}", ArrayType(MATCH)),
        ]
        docs = with_computed(docs, text_column, fields, start)

    def joined(name: str):
        return F.flatten(F.array(*[f"_{name}_{i}" for i in range(passes)]))

    found = docs.withColumns({
        "n_hit": F.size(F.array_distinct(joined("hits"))).cast("long"),
        "items": F.array_sort(F.array_distinct(joined("items"))),
        "matches": joined("matches"),
    })
    return found.drop(*[f"_{name}_{i}" for name in ("hits", "items", "matches") for i in range(passes)])


def decontaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of `docs` without any overlap with `benchmark`, unchanged."""
    return where_computed(docs, text_column, lambda rows, text: with_overlaps(rows, benchmark, text), "n_hit = 0")
