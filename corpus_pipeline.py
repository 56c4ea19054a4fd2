"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it has kept and is stored before the next one
starts, so a lost executor or a stopped run costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import languages, near_texts, packing
from salesmart.llm.queries import tokenizer_file
from salesmart.llm.repeated_words import remove_repeated_words
from salesmart.llm.texts import as_given, told_apart
from salesmart.sources.storage import new_run_dir


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language, null texts and those without a letter, and tell the language of unlabelled ones."""
    return languages.in_known_languages(docs, languages.learn(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, once if its row is repeated.

    Different texts under one doc_id are judged each on its own. Rows with a null doc_id, and texts that are null or blank, stay.
    """
    texts = told_apart(docs)
    others = near_texts.near_duplicates(texts).where(~F.col("kept")).select("doc_id")
    left = texts.where("doc_id is not null").join(others, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return as_given(left).select(docs.columns).union(docs.where("doc_id is null"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and documents of which nothing else is left.

    Null and empty texts stay, repeated rows do not count against each other, and all columns keep their values but for
    ``text`` and ``n_chars``.
    """
    own = {name: f"given_{name}" for name in ("n_words", "n_removed") if name in docs.columns}
    left = remove_repeated_words(docs.withColumnsRenamed(own)).where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.drop("n_words", "n_removed").withColumnsRenamed({new: old for old, new in own.items()}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids and say where each piece of them goes in sequences of 2048.

    A null or empty text is its end token only; repeated rows are packed as often as they occur.
    """
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
