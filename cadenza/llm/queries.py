"""The operators applied to stored tables; each function takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.batches import table
from cadenza.llm.jaccard_join import join_similar
from cadenza.llm.mixing import allot_words
from cadenza.llm.near_dups import near_copies
from cadenza.llm.packing import pack_documents
from cadenza.llm.quality_model import QualityModel, fit_quality_model, score_quality
from cadenza.llm.repetition import judge_repetition
from cadenza.llm.target_sampling import sample_like
from cadenza.llm.token_alignment import align_tokens
from cadenza.llm.token_counts import count_tokens
from cadenza.llm.token_files import read_token_files, write_token_files
from cadenza.llm.topk import top_products
from cadenza.llm.url_filter import judge_urls
from cadenza.session import work_folder

LISTED_ADDRESSES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
TOKEN_LIMIT = 512
QUALITY_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, deciding address and verdict."""
    listed = spark.createDataFrame(list(LISTED_ADDRESSES), "address string, verdict string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to files and reads back position, count and checksum."""
    path = work_folder(spark, "tokens")
    write_token_files(table(spark, folder, "documents"), tokenizer_file(TRAINING_VOCABULARY),
                      f"{path}/files", END_ID)
    return read_token_files(spark, f"{path}/files").select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition rule's figures and verdict for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge_repetition(docs, drop_text=True).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "repeat_share", "dup_line_share")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document goes when all are packed into training sequences."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file(TRAINING_VOCABULARY))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of 512 tokens."""
    docs = table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), drop_text=True).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return allot_words(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_copies(table(spark, folder, "documents"), shingle_words=3, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept for testing: a quarter of them, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def trained_quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> QualityModel:
    """A model of ``docs`` and the stored quality labels that are not held out."""
    labels = table(spark, folder, "labels").where(~held_out()).select(
        "doc_id", F.col("quality").alias("label"))
    return fit_quality_model(docs, labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether its label was held out of training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, trained_quality_model(spark, folder, docs), drop_text=True)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_SCORE).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by sharing at least 85 % of their four-word shingles."""
    return join_similar(table(spark, folder, "documents"), shingle_words=4, percent=85)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn into the sample."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return sample_like(docs, table(spark, folder, "benchmark"), drop_text=True).select(
        "doc_id", "n_features", "weight", "score", "rank")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary correspond in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        digest.alias("groups_sha256"))
