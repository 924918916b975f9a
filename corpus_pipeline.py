"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before left, stored as Parquet, and its decisions take
effect: documents of poor quality and repetitive ones go, one of each group of near copies stays, sources
are mixed by weight, and the mix is packed into sequences. All stages but the last return the columns of
the documents table. Nulls, empty texts and repeated rows are handled as the operators' docstrings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.batches import stored, table
from cadenza.llm.mixing import mixed_texts
from cadenza.llm.near_dups import without_near_copies
from cadenza.llm.packing import pack_documents
from cadenza.llm.quality_model import score_quality
from cadenza.llm.queries import TRAINING_VOCABULARY, tokenizer_file, trained_quality_model
from cadenza.llm.repetition import judge_repetition

# A text goes if the classifier finds it more likely poor than good.
LEAST_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    scored = score_quality(docs, trained_quality_model(spark, folder, docs))
    return scored.where(F.col("score") >= LEAST_SCORE).select(*docs.columns)


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return judge_repetition(docs).where("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_copies(docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    mixed = mixed_texts(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file(TRAINING_VOCABULARY))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_unrepetitive),
    ("near-copy removal", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in ``folder``; returns where each piece is packed."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
