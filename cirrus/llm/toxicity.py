"""Toxic passages: maximum-scoring segments over token log-odds, judged by extreme-value statistics.

Weights are log-odds between toxic and other labelled documents under an informative
Dirichlet prior, of whole words and of word beginnings, which also cover endings that no
labelled document has. A text is scanned once for its maximal-scoring segments; each segment's
score gives the number of such segments expected by chance in a text of that length, and
these expectations together give the document's score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cirrus.llm.common import text_bytes, with_computed
from cirrus.llm.near_duplicates import shingle_hasher

WORD = re.compile(r"[^\W\d_]+")

LABELLED = 200_000
"""About how many labelled documents the weights are learnt from; more are thinned by a hash of their ids."""

LEXICON = 50_000
"""Most words and beginnings that get a weight, the surest first."""

BEGINNINGS = (4, 5, 6)
"""Lengths in letters of the word beginnings that are tokens besides whole words."""

WORDS_KEPT = 300_000
"""Word scores that a task keeps at hand."""

PRIOR = 0.002
"""Weight of the prior, as a share of the toxic documents' words: how much evidence moves a word
from its corpus-wide share."""


def tokens(word: str) -> list[str]:
    """The word, and its beginnings marked by a hyphen."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)]


class _Scores(dict):
    """Scores of words, None for a word without a weight; the best token of a word counts."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float | None:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = best = max((self.weights[x] for x in tokens(word) if x in self.weights), default=None)
        return best


def _least_shingle():
    shingles = shingle_hasher(5)
    return lambda column: [[int(x.min() >> 1) if len(x := shingles(text)) else -1 for text in text_bytes(column)]]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class that hold a word, summed within the batch."""
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update({x for w in set(WORD.findall((text or "").lower())) for x in tokens(w)})
        words = list(counts[True].keys() | counts[False].keys())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(words, pa.string()),
                pa.array([counts[True][w] for w in words], pa.int64()),
                pa.array([counts[False][w] for w in words], pa.int64()),
            ],
            names=["word", "toxic", "other"],
        )


def learn_weights(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Log-odds of the words and word beginnings that mark toxic documents.

    A token needs a likelihood ratio (toxic documents against others) beyond 2 ln(number of
    tokens), which so many chance tokens hardly reach. Near copies would make any of their
    words look telling, so one document stands for all that share its least shingle hash.

    `docs` has `doc_id` and `text`, `labels` has `doc_id` and `toxic` (0 or 1; rows with a null
    are left out). At most LEXICON tokens return, so the result fits any task.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    share = LABELLED / max(1, known.count())
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # about LABELLED rows of two numbers
    single = (
        with_computed(texts, "text", [StructField("least", LongType())], _least_shingle)
        .groupBy("least", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    counts = (
        texts.join(F.broadcast(single), "doc_id")
        .select("text", "toxic")
        .mapInArrow(_word_counts, "word string, toxic long, other long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .persist()
    )
    toxic, other, size = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first())
    a, b, both = F.col("toxic"), F.col("other"), F.col("toxic") + F.col("other")
    share = toxic / max(1, toxic + other)
    ratio = 2 * (a * F.log(a / (both * share)) + F.when(b > 0, b * F.log(b / (both * (1 - share)))).otherwise(0))
    strength = max(1.0, PRIOR * toxic)
    prior = strength * both / max(1, toxic + other)
    weight = F.log((a + prior) / (toxic + strength - a - prior)) - F.log((b + prior) / (other + strength - b - prior))
    rows = (
        counts.where("toxic > 0")
        .select("word", weight.alias("weight"), ratio.alias("sure"))
        .where((F.col("weight") > 0) & (F.col("sure") >= 2 * math.log(max(2, size))))
        .orderBy(F.desc("sure"), "word")
        .limit(LEXICON)
        .collect()
    )
    counts.unpersist()
    return {r["word"]: r["weight"] for r in rows}


def segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, in one pass over the words with a positive score.

    `hits` are (position, score) in order; every word between them costs `gap`. Returns
    (first position, last position, score).
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total, last = 0.0, -1
    for at, score in hits:
        before = total - gap * (at - last - 1)
        total, last = before + score, at
        new = (at, at, before, total)
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= new[2]:
                k -= 1
            if k < 0 or found[k][3] >= new[3]:
                break
            new = (found[k][0], new[1], found[k][2], new[3])
            del found[k:]
        found.append(new)
    return [(a, b, after - before) for a, b, before, after in found]


def with_toxicity(
    docs: DataFrame, weights: dict[str, float], text_column: str = "text", gap: float = 0.05
) -> DataFrame:
    """`docs` with `score` (0 to 1) and `passages`, the significant toxic passages of each text.

    A word without a weight costs `gap`. A segment of score s is expected n * exp(-s) times by
    chance among n words (scores are log-odds, so their extreme-value scale is 1); it is
    significant when that is below 1. The expectations of all significant segments multiply.
    Passages hold the first and last word position, from 0, and the score. Null and empty
    texts score 0 and have no passages. These columns replace input columns of their names.
    """
    passage = StructType([StructField("first", LongType()), StructField("last", LongType()), StructField("score", DoubleType())])
    fields = [StructField("score", DoubleType()), StructField("passages", ArrayType(passage))]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def start():
        known = _Scores(shared.value)

        def judged(text: str | None) -> tuple[float, list]:
            words = WORD.findall((text or "").lower())
            hits = [(i, s) for i, s in enumerate(map(known.__getitem__, words)) if s is not None]
            if not hits:
                return (1 / (2 + len(words)) if words else 0.0), []
            found = [(x, x[2] - math.log(len(words))) for x in segments(hits, gap)]
            sure = [(x, evidence) for x, evidence in found if evidence > 0]
            evidence = sum(e for _, e in sure) if sure else max(e for _, e in found)
            passages = [{"first": a, "last": b, "score": s} for (a, b, s), _ in sure]
            return 1 / (1 + math.exp(-min(evidence, 500.0))), passages

        def compute(column: pa.Array) -> list:
            return list(zip(*map(judged, column.to_pylist()), strict=True)) or [[], []]

        return compute

    return with_computed(docs, text_column, fields, start)
