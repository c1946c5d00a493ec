"""Preparing a training corpus: from raw documents to packed token sequences.

``run`` applies the stages to the ``documents`` table of a folder.  Each stage
is written as Parquet to the shared work folder and read again by the next, so
a lost executor costs one stage's missing tasks and not the chain.  What a stage
wrote besides its result is removed when it is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.llm.common import documents, result_only, stored
from sunledger.llm.lines import without_repeated_lines
from sunledger.llm.mixing import mixed_documents
from sunledger.llm.near import without_near_duplicates
from sunledger.llm.packing import packed_documents
from sunledger.llm.quality import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier rejects go."""
    return good_documents(spark, docs, sf_dir)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Long lines that many documents repeat stay in one of them."""
    return without_repeated_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of exact and near copies stays."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document stands as often as the source mix takes it."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of a document lies in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_common_lines),
    ("near dedup", drop_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        with result_only(spark):
            docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
