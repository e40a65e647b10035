"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it
keeps, with the columns they came with; the last one returns what its files
say of each document.  ``run`` applies them to the documents of a folder and
stores what each stage keeps before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendorscope.llm import decontaminate, language, mixing, simhash, token_files
from vendorscope.llm.common import held_out, read, store, work_path
from vendorscope.llm.jobs import tokenizer_text


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose best two languages are about as likely."""
    model = language.train(docs.where(~held_out(F.col("doc_id"))), "text", "lang", "doc_id")
    found = docs.select(F.struct("*").alias("row"), language.predict(F.col("text"), model).alias("p"))
    return found.where((F.col("p.lang") != language.UNDETERMINED) & ~F.col("p.ambiguous")).select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.one_of_each(docs, "doc_id", "text", shingle=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("hash"), "text")
    found = decontaminate.find_passages(rows, "hash", "text", read(spark, tables_dir, "benchmark"), "item_id", "text")
    found = store(found.select(F.col("doc_id").alias("hash")).distinct(), "contaminated")
    return rows.join(found, "hash", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its share of the words."""
    mixed = mixing.mix(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source"), "doc_id", "text", "source")
    copies = F.expr("sequence(1, mix.copies)")
    return mixed.where("mix.copies > 0").select("row", F.explode(copies)).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the documents' token ids to files and read them back."""
    path = work_path(spark, "token-files")
    token_files.write(docs, "doc_id", "text", path, tokenizer_text(), end_id=2)
    return token_files.read_ids(spark, path, with_ids=False).drop("ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents below ``tables_dir``."""
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), "documents")
    return STAGES[-1][1](spark, docs, tables_dir)
