"""Queries that apply the corpus operators to whole tables: functions of (session, folder)."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.common import read
from cirrus.llm.conversations import chat_texts
from cirrus.llm.decontamination import with_overlaps
from cirrus.llm.html_text import page_texts
from cirrus.llm.licenses import with_licenses
from cirrus.llm.line_dedup import without_repeated_lines
from cirrus.llm.mixing import mixed
from cirrus.llm.near_duplicates import near_duplicates
from cirrus.llm.token_counts import with_token_counts
from cirrus.llm.token_files import encode_corpus
from cirrus.llm.toxicity import learn_weights, with_toxicity
from cirrus.session import run_folder


def tokenizer_path(name: str) -> str:
    return posixpath.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their ids, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, judged by weights learnt from labelled documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    weights = learn_weights(docs, read(spark, folder, "labels").where(~held_out()))
    return with_toxicity(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_path("byte_bpe_50k.json")).drop("text")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many words of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = with_overlaps(docs, read(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return page_texts(read(spark, folder, "pages"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by pairs of neighbouring words."""
    return near_duplicates(read(spark, folder, "documents"), words=2)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in each document."""
    return with_licenses(read(spark, folder, "documents").select("doc_id", "text")).drop("text")


def maximal_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that are not the beginning of a longer one, as chat text."""
    return chat_texts(read(spark, folder, "conversations"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes, and where in the mix."""
    return mixed(read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the packed token files, and a checksum of its ids as read back."""
    docs = read(spark, folder, "documents")
    return encode_corpus(docs, tokenizer_path("word_bpe_49k.json"), run_folder(spark, "token-files"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because many others hold them, and a checksum of the rest."""
    kept = without_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
