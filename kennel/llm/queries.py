"""The corpus operators applied to the tables of a folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kennel.llm.conversations import format_conversations
from kennel.llm.decontamination import contamination
from kennel.llm.language import identify_languages, learn_languages
from kennel.llm.line_dedup import without_repeated_lines
from kennel.llm.main_text import extract_main_text
from kennel.llm.near_duplicates import near_duplicates
from kennel.llm.phrases import mine_phrases
from kennel.llm.piece_encoding import encode_documents, load_piece_model
from kennel.llm.similar_sets import similar_documents
from kennel.llm.token_counts import count_section_tokens, load_token_ranks, text_lines
from kennel.llm.toxicity import learn_toxicity, score_toxicity
from kennel.llm.vector_search import top_products, usable


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(key: str, folds: int) -> Column:
    """The fold of a row, from a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % folds


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Per document: how many words and items of the benchmark it repeats."""
    return contamination(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its SimHash fingerprint and its group of near duplicates."""
    return near_duplicates(_table(spark, source, "documents"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its language, learned from the labelled documents outside fold 2 of 4."""
    documents = _table(spark, source, "documents")
    held_out = F.coalesce(_fold("doc_id", 4) == 2, F.lit(False))
    found = identify_languages(documents, learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "breaks")


def line_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Per line of each document: how many of the document's tokens start in it."""
    ranks = load_token_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return count_section_tokens(_table(spark, source, "documents"), text_lines("text"), ranks)


def document_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Per document: the pieces of its text, and whether they decode to the same text."""
    model = load_piece_model(tokenizer_file("piece_bpe_32k.model"))
    encoded = encode_documents(_table(spark, source, "documents").select("doc_id", "text"), model, decoded="decoded")
    return encoded.select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("lossless")
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Per vector with a key divisible by 50: the five others of highest inner product, in steps of 1/256."""
    vectors = _table(spark, source, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_products(vectors.select("vec_id", steps.alias("vector")), F.col("vec_id") % 50 == 0, 5)


def chat_texts(spark: SparkSession, source: str) -> DataFrame:
    """Per conversation that is no snapshot of a longer one: its turns as one text."""
    return format_conversations(_table(spark, source, "conversations"))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its toxicity, learned from the labels outside fold 1 of 3."""
    documents, labels = _table(spark, source, "documents"), _table(spark, source, "labels")
    held_out = F.coalesce(_fold("doc_id", 3) == 1, F.lit(False))
    scored = score_toxicity(documents, learn_toxicity(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Per web page: its main text."""
    pages = extract_main_text(_table(spark, source, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_lines(spark: SparkSession, source: str) -> DataFrame:
    """Per document that keeps a line: its text without the lines that stand elsewhere already."""
    documents = _table(spark, source, "documents").select("doc_id", "text")
    return without_repeated_lines(documents).withColumn("n_chars", F.length("text").cast("long"))


def document_phrases(spark: SparkSession, source: str) -> DataFrame:
    """Per language: the 2,000 phrases of two to four words that hold together most."""
    return mine_phrases(_table(spark, source, "documents"))


def document_copies(spark: SparkSession, source: str) -> DataFrame:
    """Per document: its group of documents that share four fifths of their runs of four words."""
    return similar_documents(_table(spark, source, "documents"))
