"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept and is written before the next starts,
so a run that breaks off loses one stage. All but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.common import written
from quarry.llm.lines import without_repeated_lines
from quarry.llm.mixing import mixed_documents
from quarry.llm.packing import pack_documents, word_tokenizer
from quarry.llm.quality import good_documents
from quarry.llm.simhash import without_near_duplicates
from quarry.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines, and documents of which nothing is left."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in 3 bits or fewer."""
    return without_near_duplicates(docs, shingle=3, max_bits=3)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources come out at their target weights; some come twice."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say for each piece of each document where it goes in sequences of 2048 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
