"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before it kept and returns a table
with the same columns, the last one pieces of packed sequences.  ``run`` writes
each stage's result to the shared checkpoint folder and reads it back, so a
stage starts from a table and not from the work of the stages before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import decontamination, near_duplicates, packing, surrogates, toxicity
from reelrank.llm.common import free_name, read, saved
from reelrank.llm.queries import surrogate_key, vocabulary


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labels, is under 0.7."""
    model = toxicity.fit(docs, read(spark, sf_dir, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.score(docs, model, into=score).where(F.col(score) < 0.7).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link within two bits."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, exactly or edited."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by surrogates and ``n_chars`` counted anew."""
    done = surrogates.with_surrogates(docs, surrogate_key(spark), into=free_name(docs, "n_replaced"))
    return done.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in windows of at most 2048 tokens."""
    return packing.pack(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_items),
    ("personal data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
