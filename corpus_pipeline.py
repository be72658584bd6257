"""From raw documents to packed token files, in five stages.

Each stage takes (session, documents, folder of the other tables) and returns a DataFrame,
which is written and read again before the next one. All but the last return documents with
their own columns.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cirrus.llm.common import landed, read, where_computed
from cirrus.llm.decontamination import decontaminated
from cirrus.llm.mixing import mixed
from cirrus.llm.near_duplicates import near_duplicates
from cirrus.llm.queries import held_out, tokenizer_path
from cirrus.llm.token_files import encode_corpus
from cirrus.llm.toxicity import learn_weights, with_toxicity
from cirrus.session import run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    weights = learn_weights(docs, read(spark, sf_dir, "labels").where(~held_out()))
    return where_computed(docs, "text", lambda rows, text: with_toxicity(rows, weights, text), "score < 0.5")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the least id, of each group alike in four fifths of their five-word shingles."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminated(docs, read(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, not at all, once or twice, in its order."""
    rows = docs.toDF(*(f"in_{i}" for i in range(len(docs.columns))))
    doc_id = F.col(rows.columns[[c.lower() for c in docs.columns].index("doc_id")])
    # Rows that repeat an id go to the same places.
    places = mixed(docs).groupBy(F.col("doc_id").alias("id")).agg(F.min(F.struct(F.size("places"), "places"))["places"].alias("places"))
    taken = rows.join(places, doc_id.eqNullSafe(F.col("id"))).withColumn("place", F.explode("places"))
    return taken.repartitionByRange("place", doc_id).sortWithinPartitions("place", doc_id).select(*rows.columns).toDF(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token files of all documents, in the order of their rows in `docs`, and each document's place in them."""
    row = docs.metadataColumn("_metadata")
    order = [row["file_name"], row["row_index"]]
    return encode_corpus(docs, tokenizer_path("word_bpe_49k.json"), run_folder(spark, "token-files"), order=order)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; returns what the last one gives."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
