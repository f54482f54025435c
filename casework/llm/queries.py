"""Corpus jobs over a folder of Parquet tables, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.byte_bpe import ByteBPE, encode_documents, read_ranks
from casework.llm.exact_dedup import exact_duplicates
from casework.llm.licenses import scan_licenses
from casework.llm.near_dedup import near_duplicates
from casework.llm.packing import pack_documents
from casework.llm.permutation_index import nearest_neighbours
from casework.llm.quality import judge_quality
from casework.llm.secret_scan import scan_secrets
from casework.llm.toxicity import learn_toxicity, score_toxicity
from casework.llm.url_filter import Rule, judge_urls
from casework.llm.warc import read_archives, write_archives
from casework.session import fresh_dir, table_path

#: Hosts and paths that are allowed or blocked outright; models learned from them judge the other URLs.
URL_RULES = (Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
             Rule("net", "/es/", "block"), Rule("net", "/fr/", "block"))


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder."""
    return spark.read.parquet(table_path(source_dir, name))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which row of each group of identical documents stays."""
    return exact_duplicates(table(spark, source_dir, "documents"))


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of each document: counts by kind, all spans, and a digest of the strong ones."""
    found = scan_secrets(table(spark, source_dir, "documents"))
    counts = [F.expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}')))").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    strong = F.filter("spans", lambda s: s["kind"] != "weak")
    return found.select("doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word statistics, compression figures and verdict of each document."""
    return judge_quality(table(spark, source_dir, "documents"))


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document, by a model that never saw a fifth of the labels."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = table(spark, source_dir, "labels").select("doc_id", F.col("toxic").alias("label")).filter(~held_out)
    return score_toxicity(docs, learn_toxicity(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and returns what reading them back gives for each page."""
    path = fresh_dir(spark, "llm/archives")
    write_archives(table(spark, source_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on each page's URL, by rule or else by the learned models."""
    return judge_urls(table(spark, source_dir, "pages"), URL_RULES)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, source_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Byte-level BPE of each document and back: token count, digest of the ids, digest of the decoded bytes."""
    bpe = ByteBPE(read_ranks(ranks_path or tokenizer_file("byte_bpe_50k.tiktoken")))
    return encode_documents(table(spark, source_dir, "documents"), bpe).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    pieces = pack_documents(table(spark, source_dir, "documents"), tokenizer_path or tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by four-word shingles, and which document of the group stays."""
    return near_duplicates(table(spark, source_dir, "documents"), words=4)


def licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence statements in all documents, with their family."""
    return scan_licenses(table(spark, source_dir, "documents"))


def neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    vectors = table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), count=20)
