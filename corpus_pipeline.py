"""From raw documents to token files: the corpus pipeline.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one before it
kept. The stages in between are written to the shared folder, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrank.llm.decontamination import WINDOW_WORDS, WORD, find_contamination
from salesrank.llm.language_id import predict_languages, train_language_model
from salesrank.llm.mixing import mix_sources
from salesrank.llm.near_duplicates import near_duplicates
from salesrank.llm.token_files import tokenize_to_files
from salesrank.session import fresh_dir
from salesrank.sinks.files import materialize
from salesrank.sources.tables import documents, read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in none of the learned languages and those without a letter.

    The languages are learned from the documents' own labels. Without any label no language
    can be told from another, and all documents with a letter stay. Repeated rows stay or
    go together.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return predict_languages(docs, model, docs.columns).where("known").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, that with the smallest id.

    Rows that repeat an id are one document and stay or go together; rows without an id stay.
    """
    copies = near_duplicates(docs).where(~F.col("kept") & F.col("doc_id").isNotNull())
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten neighbouring words of a benchmark item.

    Items of fewer words, such as a mere "yes", occur anywhere and prove nothing. Repeated
    rows stay or go together; documents without words stay.
    """
    items = read_table(spark, data_dir, "benchmark").where(F.regexp_count("text", F.lit(WORD)) >= WINDOW_WORDS)
    found = find_contamination(docs, items, docs.columns)
    return found.where(F.col("n_hit") == 0).select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of words.

    A document taken twice is two equal rows. Rows that repeat an id are taken alike.
    """
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    return (
        rows.join(taken.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("taken_id")))
        .select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row"))
        .select("row.*")
    )


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents to token files; returns where each one lies in them.

    Repeated rows are written each, and a document without a text as an end mark alone.
    """
    return tokenize_to_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("identify languages", keep_identified_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark passages", drop_contaminated),
    ("mix sources", mix_to_targets),
    ("write token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""

    def step(docs: DataFrame, stage) -> DataFrame:
        return materialize(stage[1](spark, docs, data_dir), fresh_dir(spark, "corpus-stage"))

    return reduce(step, STAGES, documents(spark, data_dir))
