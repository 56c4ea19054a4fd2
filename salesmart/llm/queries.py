"""Ready-made runs of this package's operations over the ``documents``, ``embeddings`` and ``pages`` tables.

Each takes (spark, folder of tables) and returns one row per document, vector, page, piece or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    byte_pairs,
    language_model,
    languages,
    near_texts,
    near_vectors,
    nearest_vectors,
    packing,
    wavelet,
)
from salesmart.llm.main_text import extract_main_text
from salesmart.llm.repeated_bytes import remove_repeated_bytes
from salesmart.llm.repeated_words import remove_repeated_words
from salesmart.sources.storage import new_run_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A stored tokenizer of the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text to byte-pair ids and decode them again, with a digest of each."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_pairs.decode(byte_pairs.encode(_documents(spark, folder), ranks).drop("offsets"), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the token ids of all documents into training sequences of 2048."""
    pieces = packing.token_pieces(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to wavelet-matrix files and read them back, with a checksum of each."""
    shards = new_run_dir(spark, "token-shards")
    wavelet.write_shards(_documents(spark, folder), tokenizer_file("word_bpe_49k.json"), shards)
    return wavelet.read_shards(spark, shards).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text by a language model that has learned from nine tenths of them."""
    documents = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model = language_model.train(documents.where(~held_out))
    return language_model.score(documents, model).withColumn("held_out", held_out)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors.nearest(embeddings.where("vec_id % 20 = 0"), embeddings)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosines reach 0.95."""
    return near_vectors.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 20 words and more that occur earlier, with a digest of what is left of each text."""
    left = remove_repeated_words(_documents(spark, folder).select("doc_id", "text"))
    blank = r"[\x20\x09-\x0D]+"
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), blank, " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove strings of 100 bytes and more that occur earlier, with a digest of what is left of each text."""
    left = remove_repeated_bytes(_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts whose runs of five words overlap by 0.8 and more."""
    return near_texts.near_duplicates(_documents(spark, folder))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, told by machines that have learned from two thirds of the labelled ones."""
    documents = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    teller = languages.learn(documents.where(~held_out))
    told = languages.tell_languages(documents.select("doc_id", "text"), teller)
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, adverts, comments and the like."""
    pages = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
