"""The text operators applied to whole tables: functions of (spark, base_dir)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    chunks, decontamination, language, lexical, main_text, near_duplicates, packing, quality, repeated_bytes,
    surrogates, toxicity, vector_codes)
from reelrank.llm.common import held_out, read


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = near_duplicates.group(read(spark, base_dir, "documents"))
    # hex() of a negative long gives its 64 bits as an unsigned number, as wanted.
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def surrogate_key(spark: SparkSession) -> bytes:
    """The key of the surrogates: the setting ``spark.reelrank.surrogateKey``, or a random one that nobody keeps."""
    setting = spark.conf.get("spark.reelrank.surrogateKey", None)
    return setting.encode()[:64] if setting else secrets.token_bytes(32)


def private_data_replaced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    done = surrogates.with_surrogates(read(spark, base_dir, "documents"), surrogate_key(spark))
    return done.select("doc_id", "text", "n_replaced")


def adaptive_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's counts and whether it passes the rules of its language and source."""
    return quality.judge(read(spark, base_dir, "documents")).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity, learned from labels outside the held-out third."""
    docs = read(spark, base_dir, "documents")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.fit(docs, read(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def vocabulary() -> str:
    """The byte-level vocabulary in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into windows of at most 2048 tokens; one row per piece."""
    return packing.pack(read(spark, base_dir, "documents"), vocabulary())


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of documents that already occurred in another place."""
    return chunks.repeated_passages(read(spark, base_dir, "documents"))


def benchmark_items_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or edited, with their places."""
    return decontamination.find_items(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from documents outside the held-out third."""
    docs = read(spark, base_dir, "documents")
    found = language.identify(docs.select("doc_id", "text"), language.fit(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_bytes_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document lies in 200-byte strings that occur more than once, and a digest of the rest."""
    return repeated_bytes.remove_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read(spark, base_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each benchmark item, the ten documents that match its words best."""
    return lexical.top_documents(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding's code, its error, its label's summed error, and a digest of the codebooks."""
    vectors = read(spark, base_dir, "embeddings")
    books = vector_codes.fit(vectors)
    coded = vector_codes.encode(vectors, books).drop("embedding")
    return vector_codes.with_group_error(coded, "label", into="label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
