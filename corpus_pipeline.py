"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, and its result is written to the
shared work folder before the next one starts, so a lost machine costs one stage
at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.decontamination import drop_contaminated
from barflow.llm.language import keep_identified
from barflow.llm.near_duplicates import keep_one_of_each
from barflow.llm.packing import pack_documents
from barflow.llm.repeated_passages import drop_repeated_passages
from barflow.session import new_run_path
from barflow.sources.tables import read_table

#: Words that a tokenizing worker remembers: few, since workers still hold memory from the stages before.
CACHE_PIECES = 100_000


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach to recognise."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 35 words that occur elsewhere."""
    return drop_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences."""
    return pack_documents(docs, cache_pieces=CACHE_PIECES)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", decontaminate),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs, root = read_table(spark, data_dir, "documents"), new_run_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
