"""Token counts of whole texts by a two-tier lookup on the map side.

The lengths of the corpus's most frequent pre-tokens are broadcast as one small table. What
it lacks is encoded once in each task and then kept there, so no pre-token is ever shuffled.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField

from cirrus.llm.common import with_computed
from cirrus.llm.encoding import load_tokenizer, pre_tokens, special_texts, whole_text_needed, worker_cache

FREQUENT = 10_000
"""Entries of the broadcast table."""

TRACKED = 50_000
"""Counters of the sketch that finds the frequent pre-tokens."""

GROUPS = 100
"""Groups of tasks whose sketches are merged first, so that no task merges those of all."""


def frequent_pre_tokens(docs: DataFrame, text_column: str = "text") -> list[str]:
    """About the FREQUENT most frequent pre-tokens of all texts, by a mergeable sketch.

    Only sketches of at most TRACKED counters leave the tasks.
    """
    group = (F.spark_partition_id() % GROUPS).alias("group")
    words = docs.select(group, F.explode(F.split(F.col(f"`{text_column}`"), " ")).alias("word")).where("word != ''")
    sketches = words.groupBy("group").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    # Grouped by a constant, a corpus without words gives no row instead of a sketch that cannot be read.
    whole = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    row = whole.select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top")).first()
    return [f" {x['item']}" for x in row["top"]] if row else []


def with_token_counts(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text", limit: int = 512
) -> DataFrame:
    """`docs` with `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens).

    Counts equal those of the tokenizers library for the whole text, without added begin or
    end tokens; special strings inside a text count as the library takes them. The tokenizer
    must split before each single space, as byte-level and word-end ones do. Null counts as
    empty. These columns replace input columns of their names.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(definition)
    frequent = frequent_pre_tokens(docs, text_column)
    special = special_texts(definition)
    encoded = tokenizer.encode_batch_fast(frequent, add_special_tokens=False)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((definition, dict(zip(frequent, map(len, encoded), strict=True))))

    def start():
        definition, lengths = shared.value
        misses = worker_cache(definition, "lengths", lambda ids: len(ids) // 4)

        def count(text: str) -> int:
            if whole_text_needed(text, special):
                return len(misses.encode(text)) // 4
            total = 0
            for piece, times in Counter(pre_tokens(text)).items():
                length = lengths.get(piece)
                total += times * (misses[piece] if length is None else length)
            return total

        def compute(column: pa.Array) -> list:
            counts = [count(x or "") for x in column.to_pylist()]
            sizes = [len(x or b"") for x in column.cast(pa.binary()).to_pylist()]
            return [sizes, counts, [n > limit for n in counts]]

        return compute

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    return with_computed(docs, text_column, fields, start)
