"""The operators of this subpackage applied to the sample tables, one query each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordergate.llm import chat_format, decontaminate, language, main_text, neighbours, packing, secrets, sentence_pieces, simhash, toxicity, warc
from ordergate.llm.storage import new_path, read_table

VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _checksum_share(parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format conversation rows and describe what reading the formatted texts gives back."""
    records = chat_format.with_turns(chat_format.conversations_from_rows(rows))
    written = records.select("conv_id", chat_format.formatted("turns").alias("out")).select("conv_id", "out.*")
    read = written.withColumn("back", chat_format.read_back("formatted", "loss_mask"))
    lines = F.transform("back.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("back.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("back.loss_text").cast("long").alias("loss_chars"),
        F.sha2("back.loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; one row per piece with its place.

    Token ids are left out, but for a checksum.
    """
    pieces = packing.tokenized_pieces(read_table(spark, tables_dir, "documents"), tokenizer_path())
    packed = packing.pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back; one row per record."""
    path = new_path(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).drop("payload")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text.main_text_of("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_contamination(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id", "contamination.*")
    hit = decontaminate.hit_words(F.col("runs"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_checksum_share(4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(docs, "text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out fifth's labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_checksum_share(5) == 0, F.lit(False))
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of(docs, "text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: counts of the base kinds, and where all spans are."""
    docs = secrets.with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = docs.select("doc_id", F.coalesce("secrets", F.array()).alias("spans"))
    kinds = [rule.kind for rule in secrets.BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.filter("spans", lambda s: s["kind"].isin(kinds)))
    return found.select("doc_id", *map(count, kinds), F.sha2(base, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as counts and digests."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", sentence_pieces.encoded(docs, "text", tokenizer_path(PIECE_MODEL)).alias("found"))
    return found.select(
        "doc_id",
        F.floor(F.octet_length("found.ids") / 4).alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
        "found.same_as_library",
    )
