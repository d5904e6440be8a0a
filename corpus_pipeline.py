"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root) and returns a DataFrame. ``run`` writes
every stage's result to the shared working folder and reads it back as the
next one's input, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicebay.llm.bpe import vocabulary_path
from servicebay.llm.neardup import Settings, without_near_duplicates
from servicebay.llm.packing import packed
from servicebay.llm.passages import without_repeats
from servicebay.llm.quality import clean_documents
from servicebay.llm.tables import read_corpus
from servicebay.workspace import new_output_dir

# A pair at 80 % shares a table in 99.9 % of cases, and its sketches agree in 64 % of their places more surely still.
NEAR = Settings(percent=80, halves=15, sketch_percent=64)


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Accepted documents, without their failing lines."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, linked from 80 % similarity."""
    return without_near_duplicates(docs, new_output_dir(spark, "near-duplicates"), NEAR)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without passages of over 50 words, or of 400 bytes, that occur more than once."""
    return without_repeats(docs, new_output_dir(spark, "passages"), over_words=50)


def sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every remaining document's pieces with their places in the training sequences."""
    return packed(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    folder = new_output_dir(spark, "corpus")
    docs = read_corpus(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
