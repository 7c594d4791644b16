"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, documents, data folder).  Its result is written as Parquet and read again, so a
stage starts from files and not from the work before it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plateau.llm.common import read
from plateau.llm.decontaminate import drop_contaminated
from plateau.llm.near_dedup import keep_one_each
from plateau.llm.piece_tokenizer import encode_documents, read_model
from plateau.llm.quality_rules import keep_good
from plateau.llm.substring_dedup import cut_repeats
from plateau.session import checkpoint_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return cut_repeats(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without text of the benchmark."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark", "item_id", "text"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, number of tokens, token ids and the digest of the text decoded from them."""
    return encode_documents(docs, read_model())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; the files go to a new folder in the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
