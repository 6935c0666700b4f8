"""Clean a corpus of documents and pack it for training.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written to
shared storage and read back as the next stage's documents.  All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm import decontaminate, language, packing, queries, secrets, simhash
from ordergate.llm.storage import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, those without any letter, and fill in missing languages.

    Without any labelled text there are no languages to choose from, and letters alone decide.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = docs.withColumn("found_language", language.language_of(docs, "text", model)["lang_pred"])
    known = told.where(F.col("found_language") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "found_language")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    marked = decontaminate.with_contamination(docs, read_table(spark, tables_dir, "benchmark"), into="found_passages")
    return marked.where(F.size("found_passages.runs") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a mask; all documents stay, and n_chars follows the text."""
    found = secrets.with_secrets(docs, into="found_secrets")
    masked = found.withColumn("text", secrets.redacted(F.col("text"), F.col("found_secrets")))
    changed = F.size("found_secrets") > 0
    return masked.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens; one row per piece with its token ids and place.

    ``packing.token_sequences`` joins the pieces of each sequence.
    """
    packed = packing.pack_with_tokens(packing.tokenized_pieces(docs, queries.tokenizer_path()))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), checksum, "sequence_id", "offset", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
