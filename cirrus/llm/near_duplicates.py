"""Near-duplicate documents: MinHash banding, exact confirmation, connected components.

Every document's distinct word shingles are hashed once. Documents with equal sets form a
class that its smallest id represents. Minima of many universal hashes, cut into bands,
propose candidate groups among the representatives; a pair that meets alone in a band is
first checked by its whole signature. Full sets then confirm links inside each candidate
group, and the confirmed links give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from cirrus.llm.common import landed, text_bytes, with_computed
from cirrus.llm.components import connected_components

BANDS, ROWS = 32, 6
"""A pair of similarity 0.8 shares no band in 1 of 16,000 cases."""

BLOCK_SHINGLES = 2_000_000
"""Shingles that one confirming task holds of each of its two blocks (8 bytes each)."""

WORDS_KEPT = 300_000
"""Word hashes that a task keeps at hand."""

_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_hasher(words: int) -> Callable[[bytes], np.ndarray]:
    """A function from a text to the sorted hashes of its distinct shingles of `words` words.

    Words are runs without ASCII white space, A-Z in lower case. A text of fewer words is one
    shingle; a text without words has none.
    """
    hashes = _WordHashes()

    def shingles(text: bytes) -> np.ndarray:
        found = text.lower().split()
        if not found:
            return np.empty(0, np.uint64)
        each = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
        size = min(words, len(found))
        count = len(found) - size + 1
        out = np.full(count, size, np.uint64)
        for i in range(size):
            out = (out ^ (out >> np.uint64(29))) * _MIX + each[i : i + count]
        return np.unique(out)

    return shingles


def _signer() -> Callable[[np.ndarray], np.ndarray]:
    """The minima of BANDS * ROWS universal hashes over a set of shingle hashes."""
    random = np.random.default_rng(20)
    factors = random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32) | np.uint32(1)
    shifts = random.integers(0, 1 << 32, (BANDS * ROWS, 1), np.uint32)
    room = np.empty((BANDS * ROWS, 1024), np.uint32)

    def minima(shingles: np.ndarray) -> np.ndarray:
        folded = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
        for i in range(0, len(folded), 1024):
            part = folded[None, i : i + 1024]
            into = room[:, : part.shape[1]]
            np.multiply(factors, part, out=into)
            np.add(into, shifts, out=into)
            np.minimum(least, into.min(axis=1), out=least)
        return least

    return minima


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """Per document: set size, hash of the whole set, band hashes, and a byte of each minimum."""

    def start():
        shingles, minima = shingle_hasher(words), _signer()
        powers = np.array([pow(int(_MIX), i + 1, 1 << 64) for i in range(ROWS)], np.uint64)
        bands = np.arange(BANDS, dtype=np.uint64) << np.uint64(58)

        def compute(column: pa.Array) -> list:
            out: list[list] = [[], [], [], []]
            for text in text_bytes(column):
                own = shingles(text)
                row = [len(own), None, None, None]
                if len(own):
                    least = minima(own)
                    keys = (least.reshape(BANDS, ROWS).astype(np.uint64) * powers).sum(axis=1, dtype=np.uint64)
                    keys = ((keys ^ (keys >> np.uint64(31))) + bands) * _MIX
                    row[1:] = xxhash.xxh3_128_digest(own.tobytes()), keys.view(np.int64), least.astype(np.uint8).tobytes()
                for values, value in zip(out, row, strict=True):
                    values.append(value)
            return out

        return compute

    fields = [
        StructField("n_shingles", LongType()),
        StructField("set_hash", BinaryType()),
        StructField("bands", ArrayType(LongType())),
        StructField("minima", BinaryType()),
    ]
    return with_computed(docs, "text", fields, start).drop("text")


def _alike(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs whose signatures agree as often as a linked pair's can, six deviations allowed."""
    share, n = percent / 100, BANDS * ROWS
    least = n * (share - 6 * (share * (1 - share) / n) ** 0.5)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (
                    np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, n) for i in (2, 3)
                )
                yield batch.select([0, 1]).filter(pa.array((a == b).sum(axis=1) >= least))

    joined = pairs.join(signatures.toDF("a", "a_minima"), "a").join(signatures.toDF("b", "b_minima"), "b")
    return joined.select("a", "b", "a_minima", "b_minima").mapInArrow(keep, "a long, b long")


def _candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Links that join all representatives which may be similar, without all pairs of a band.

    A band hash that many share links each of them to the smallest id.
    """
    entries = classes.select("id", F.explode("bands").alias("band"))
    shared = landed(
        entries.groupBy("band")
        .agg(F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b"))
        .where("n > 1 and a < b"),
        "bands",
    )
    pairs = _alike(shared.where("n = 2").select("a", "b").distinct(), classes.select("id", "minima"), percent)
    stars = entries.join(shared.where("n > 2").select("band", "a"), "band").where("id > a").select("a", "id")
    return pairs.union(stars)


def spanning_links(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what all links between similar sets would connect.

    Each set is compared with those that no earlier one has reached, and of these only with
    sets of a fitting size, so a large group of copies is used up after a few comparisons.
    """
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    sizes = np.array([len(sets[i]) for i in order], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1].astype(np.int32)
    own = [codes[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
    rest, links, reached = np.arange(len(order)), [], []
    present = np.zeros(codes.max() + 1, np.int32)
    while len(rest):
        if not reached:
            reached.append(rest[0])
            codes, rest, starts = codes[starts[1] :], rest[1:], starts[1:] - starts[1]
            if not len(rest):
                break
        at = reached.pop()
        size = sizes[at]
        low = np.searchsorted(sizes[rest], -(-size * percent // 100))
        high = np.searchsorted(sizes[rest], size * 100 // percent, "right")
        if low == high:
            continue
        present[own[at]] = 1
        common = np.add.reduceat(present[codes[starts[low] : starts[high]]], starts[low:high] - starts[low])
        present[own[at]] = 0
        found = np.flatnonzero(100 * common >= percent * (size + sizes[rest[low:high]] - common)) + low
        if len(found):
            links += [(ids[order[at]], ids[order[i]]) for i in rest[found]]
            reached += list(rest[found])
            left = np.ones(len(rest), bool)
            left[found] = False
            codes = codes[np.repeat(left, np.diff(starts))]
            rest = rest[left]
            starts = np.concatenate([[0], np.cumsum(sizes[rest])])
    return links


def _confirmed(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of one candidate group, by their full sets.

    A group beyond one block of shingles is cut into blocks, and every two blocks meet.
    """
    sizes = groups.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")
    )
    placed = groups.join(sizes, "component").select(
        "id", "component", "blocks", F.expr("cast(pmod(xxhash64(id), blocks) as int)").alias("block")
    )

    def start():
        shingles = shingle_hasher(words)
        return lambda column: [[shingles(x).tobytes() for x in text_bytes(column)]]

    sets = with_computed(docs.join(placed, "id"), "text", [StructField("set", BinaryType())], start)
    met = sets.select(
        "component",
        F.explode(F.expr("transform(sequence(0, blocks - 1), x -> struct(least(x, block) as i, greatest(x, block) as j))")).alias("at"),
        "id",
        "set",
    )
    met = met.select("component", "at.i", "at.j", "id", "set")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []
        for batch in batches:
            found = []
            for *at, id_, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if at != key:
                    found += spanning_links(ids, sets, percent) if len(ids) > 1 else []
                    key, ids, sets = at, [], []
                ids.append(id_)
                sets.append(np.frombuffer(own, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])
        if len(ids) > 1:
            found = spanning_links(ids, sets, percent)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    keys = ["component", "i", "j"]
    return met.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The group of near-duplicates of every document.

    Documents are linked when their distinct shingles of `words` words have a Jaccard
    similarity of at least `percent` / 100. Returns one row per input row: `doc_id`,
    `n_shingles`, `component_id` (the smallest id that links reach) and `kept` (true for that
    document). Null or wordless texts are linked with nothing. Rows with one id are one
    document: kept or dropped together. A row without an id is linked with nothing, has no
    component and is kept. Other columns of `docs` are not read.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    signed = landed(_signed(texts, words), "signatures")
    usable = signed.where("n_shingles > 0 and id is not null")
    equal = usable.groupBy("set_hash").agg(F.min("id").alias("first_id"))
    classes = landed(usable.join(equal, "set_hash").where("id = first_id").drop("set_hash", "first_id"), "classes")
    candidates = connected_components(_candidates(classes, percent))
    groups = classes.select("id", "n_shingles").join(candidates.withColumnRenamed("node", "id"), "id")
    links = _confirmed(texts.where("id is not null"), groups, words, percent)
    linked = connected_components(links)
    return (
        signed.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("set_hash")).alias("set_hash"))
        .join(equal, "set_hash", "left")
        .join(linked.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            F.coalesce("component", "first_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
