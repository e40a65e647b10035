"""The text operators applied to the tables of a folder, one function per job.

Each takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.llm import (alignment, decontaminate, language, mixing, pages, personal_data, quality, repeats, simhash,
                             token_counts, token_files, vector_codes, vector_search)
from vendorscope.llm.common import held_out, read, work_path


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    docs = read(spark, tables_dir, "documents")
    labels = (read(spark, tables_dir, "labels").where("quality IN (0, 1)")
              .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    known = docs.select("doc_id", "text").where(~held_out(F.col("doc_id"))).join(labels, "doc_id")
    weights = quality.train(known, "text", "quality", "doc_id")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def identify_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the known languages of those not held out."""
    docs = read(spark, tables_dir, "documents")
    model = language.train(docs.where(~held_out(F.col("doc_id"))), "text", "lang", "doc_id")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        language.predict(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    docs = read(spark, tables_dir, "documents")
    return (simhash.near_duplicates(docs, "doc_id", "text", shingle=4, max_bits=4)
            .select("doc_id", "fingerprint", "component_id"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return decontaminate.find_passages(read(spark, tables_dir, "documents"), "doc_id", "text",
                                       read(spark, tables_dir, "benchmark"), "item_id", "text")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture of sources takes."""
    mixed = mixing.mix(read(spark, tables_dir, "documents").select("doc_id", "text", "source"),
                       "doc_id", "text", "source", weights=(5, 2, 1), share=1.5, most_epochs=2)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies")


def tokenizer_text(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """A tokenizer file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def tokenizer_bytes(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A binary tokenizer file's content; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common the pairs are."""
    return alignment.align_tokens(read(spark, tables_dir, "documents"), "doc_id", "text", tokenizer_text(), tokenizer_bytes())


def count_tokens(spark: SparkSession, tables_dir: str, most: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over ``most`` tokens."""
    text = F.coalesce("text", F.lit(""))
    found = read(spark, tables_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.count_tokens(text, tokenizer_bytes()).alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > most)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight code bytes for every embedding, with what the codes lose."""
    return vector_codes.compress(read(spark, tables_dir, "embeddings"), "vec_id", "embedding", "label")


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files and return what those files say of each document."""
    path = work_path(spark, "token-files")
    token_files.write(read(spark, tables_dir, "documents"), "doc_id", "text", path, tokenizer_text(), end_id=2)
    return token_files.read_ids(spark, path, with_ids=False).drop("ids")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = read(spark, tables_dir, "pages").select("page_id", "url", pages.extract(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def search_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all the others."""
    return vector_search.top_k(read(spark, tables_dir, "embeddings"), "vec_id", "embedding",
                               F.col("vec_id") % 20 == 0, k=20, scale=64)


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of over 50 words that a document shares with another one."""
    return repeats.repeated_passages(read(spark, tables_dir, "documents"), "doc_id", "text", least=51)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card or phone numbers."""
    docs = read(spark, tables_dir, "documents")
    field = personal_data.train(docs, "text", "doc_id")
    return docs.select("doc_id", personal_data.find(F.col("text"), field).alias("p")).select("doc_id", "p.*")
