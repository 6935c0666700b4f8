"""Every corpus query over empty tables and over tables with odd rows and clashing extra columns.

All rows are made up for the tests.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordergate.llm import packing, queries
from ordergate.llm.storage import read_table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Names that the operators use for columns of their own.
CLASHING = ["fp", "root", "row", "part", "open", "score", "query", "piece", "length", "secrets", "contamination", "turns", "payload", "copy"]

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
LONG = "a long text without end " * 20_000
ROWS = {
    "documents": [
        (1, f"before {PASSAGE} after", "en", "web", None),
        (2, "der Hund und die Katze schlafen heute", "de", None, 5),
        (2, "der Hund und die Katze schlafen heute", "de", None, 5),
        (3, "", "en", "web", 0),
        (4, None, None, None, None),
        (None, "a text that has no id at all", "en", "web", 1),
        (5, LONG, "en", "web", len(LONG)),
        (6, "12345 !!! 67890", None, "web", 1),
        (7, "password = abcdefgh12345 is written here", "en", "web", 1),
        (8, "\u0000 \ud7ff \U0001f600 odd signs", "en", "web", 1),
    ],
    "benchmark": [(1, PASSAGE), (1, PASSAGE), (2, None), (3, ""), (None, "short item")],
    "labels": [(1, 1, 0), (2, 1, 1), (2, None, 1), (None, 1, 1), (3, 1, None), (99, 1, 0)],
    "pages": [(1, "u", "<p>a</p>"), (1, "u", "<p>a</p>"), (2, None, None), (3, "u", ""), (4, "u", "<div><p>never closed"), (None, None, "<p>b")],
    "embeddings": [(100, [1.0, 2.0], 1), (101, [1.0, 2.0], 1), (102, None, None), (103, [], 1), (104, [1.0], 1), (200, [0.0, 0.0], 1)],
    "conversations": [(1, 0, "user", "a"), (1, 1, "assistant", None), (2, None, None, None), (None, 0, "user", "b"), (1, 1, "assistant", None)],
}


def write_tables(spark, rows) -> str:
    folder = tempfile.mkdtemp(prefix="odd-corpus-")
    for name, schema in SCHEMAS.items():
        table = spark.createDataFrame(rows[name], schema)
        table.select("*", *[F.lit("x").alias(c) for c in CLASHING]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark):
    return write_tables(spark, dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="module")
def odd(spark):
    return write_tables(spark, ROWS)


PER_DOCUMENT = [
    queries.contaminated_documents,
    queries.document_languages,
    queries.document_toxicity,
    queries.near_duplicate_documents,
    queries.document_secrets,
]


@pytest.mark.parametrize("query", [*PER_DOCUMENT, queries.packed_documents, queries.embedding_neighbours, queries.archived_pages, queries.page_texts, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize("query", PER_DOCUMENT)
def test_every_odd_document_has_its_row(spark, odd, query):
    ids = sorted(str(r.doc_id) for r in query(spark, odd).collect())
    assert ids == sorted(str(row[0]) for row in ROWS["documents"])


def test_odd_documents_are_packed_whole(spark, odd):
    rows = queries.packed_documents(spark, odd).collect()
    assert sum(r.piece == 0 for r in rows) == len(ROWS["documents"])
    assert sum(r.length for r in rows if r.doc_id == 5) > 100_000


def test_odd_pages_keep_their_rows(spark, odd):
    texts = sorted((str(r.page_id), r.text) for r in queries.page_texts(spark, odd).collect())
    assert texts == [("1", "a"), ("1", "a"), ("2", ""), ("3", ""), ("4", "never closed"), ("None", "b")]
    assert queries.archived_pages(spark, odd).count() == len(ROWS["pages"])


def test_odd_vectors(spark, odd):
    found = [(r.query_id, r.rank, r.vec_id, r.score) for r in queries.embedding_neighbours(spark, odd).collect()]
    assert found == [(100, 1, 101, 0.0)]


def test_odd_conversations(spark, odd, empty):
    assert queries.formatted_conversations(read_table(spark, empty, "conversations")).collect() == []
    found = {r.conv_id: r.n_turns for r in queries.formatted_conversations(read_table(spark, odd, "conversations")).collect()}
    assert found == {1: 3, 2: 1, None: 1}


def test_pipeline_over_odd_tables(spark, odd):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, odd).collect()}
    # 1 repeats the benchmark; 3, 4 and 6 have no letters.
    assert kept == {None, 2, 5, 7, 8}


def test_pipeline_returns_sequences_of_whole_documents(spark, odd):
    pieces = corpus_pipeline.run(spark, odd)
    rows = pieces.collect()
    with open(queries.tokenizer_path(), encoding="utf-8") as file:
        tokenizer = packing.WordTokenizer(file.read())
    assert {bytes(r.token_ids) for r in rows if r.doc_id is None} == {tokenizer.encode(["a text that has no id at all"])[0] + b"\1\0\0\0"}
    long = b"".join(bytes(r.token_ids) for r in sorted((r for r in rows if r.doc_id == 5), key=lambda r: r.start))
    assert long == tokenizer.encode([LONG])[0] + b"\1\0\0\0"
    sequences = {r.sequence_id: np.frombuffer(r.token_ids, "<u4") for r in packing.token_sequences(pieces).collect()}
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows) and max(map(len, sequences.values())) <= 4096
    for r in rows:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length].tobytes() == bytes(r.token_ids)


def test_unlabelled_documents_with_letters_are_kept(spark, odd):
    docs = read_table(spark, odd, "documents").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, odd).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "2", "2", "5", "7", "8", "None"]


def test_missing_languages_are_filled_in(spark, odd):
    rows = [(1, "the house and the garden", "en"), (2, "das haus und der garten", "de"), (3, "the garden", None), (4, "der garten", None), (5, "7", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, odd)
    assert kept.columns == docs.columns and {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 3: "en", 4: "de"}
