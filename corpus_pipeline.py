"""From raw documents to token ids, in stages.

Every stage takes the documents that the one before kept and returns documents
with the same columns, to which the first adds ``corpus_row_id`` (a column of that name is replaced); the last returns their token ids. ``run`` writes each
stage's result before the next starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import bpe, language, mixing, repeats, similar
from gridlens.llm.blocks import Blocks, only_last, stored

ROW = "corpus_row_id"
# A whole UTF-8 character, as bytes written one per character, or else a byte that belongs to none.
CHARACTER_OR_BYTE = r"([\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3})|[\x80-\xFF]"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop repeated rows and the documents whose language cannot be told: no text, or no letter in it.

    Rows with one id and text are one document. Each gets a ``corpus_row_id``, since ids can be missing or stand for several texts.
    """
    docs = stored(docs.withColumn(ROW, F.monotonically_increasing_id()))
    parser = language.learn(docs.select(F.col(ROW).alias("id"), "text", "lang"))
    known = docs.where(F.col("text").rlike(r"\p{L}"))
    if parser.languages:  # without labels no language is told, which says nothing about the texts
        known = language.identify(docs, parser, ROW).where(F.col("lang_pred") != language.UNDETERMINED)
    first = docs.groupBy("doc_id", F.sha2("text", 256)).agg(F.min(ROW).alias(ROW))
    return docs.join(known.join(first, ROW, "left_semi"), ROW, "left_semi").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; one without an id only if none has one."""
    groups = similar.similar_documents(docs, id_col=ROW).join(docs.select(ROW, "doc_id"), ROW)
    least = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", ROW))
    kept = groups.groupBy("component_id").agg(least.alias("least")).select(f"least.{ROW}")
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stand in several places; documents of which nothing is left go."""
    with Blocks(docs, ROW, "text") as blocks:
        rest = repeats.without_repeats(blocks, docs.schema[ROW].dataType.simpleString(), id_col=ROW)
        text = F.col("kept").cast("string")
        # A cut can part a character; its rest goes as well.
        whole = F.regexp_replace(F.decode("kept", "ISO-8859-1"), CHARACTER_OR_BYTE, "$1")
        text = F.when(F.is_valid_utf8(text), text).otherwise(F.encode(whole, "ISO-8859-1").cast("string"))
        rest = stored(rest.select(ROW, text.alias("text")))
    joined = docs.drop("text", "n_chars").join(rest.where(F.col("text").rlike(r"\S")), ROW)
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take of every source the words its target asks for."""
    _, placed = mixing.mix(docs, id_col=ROW)
    mixed = mixing.mixed_texts(docs, placed, id_col=ROW)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode(docs, path).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_to_targets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    with only_last(spark):
        for _, stage in STAGES:
            with only_last(spark):
                docs = stored(stage(spark, docs, tables_dir))
    return docs
