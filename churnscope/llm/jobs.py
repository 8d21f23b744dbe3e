"""Corpus jobs: each reads its tables from a data folder and returns its whole result.

Every job is a function ``(spark, data_dir) -> DataFrame``. Tokenizer files are
taken from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import bytepairs, language, licenses, packing, privacy, quality, simhash, topk, toxicity, warc, wordpieces
from churnscope.llm.staging import scratch_path
from churnscope.sources.tables import read_table

TOXIC_SCORE = 0.7


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bucket(doc_id: Column, buckets: int) -> Column:
    """Split documents by id, the same way in every run."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(buckets))


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    packed = packing.pack(packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
                          .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def private_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and revealing terms in every document: counts by kind and the places of all spans."""
    found = privacy.find_private(read_table(spark, data_dir, "documents"))
    many = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc.doc_id", *map(many, privacy.KINDS), F.sha2(privacy.written(F.col("found")), 256).alias("base_sha256"),
                        privacy.written(F.concat("found", "terms")).alias("spans"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.fit_language_model(docs.where(_bucket(F.col("doc_id"), 4) != 2))
    return (docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), model).alias("r"))
            .select("doc_id", "held_out", "r.lang_pred", "r.score", F.size("r.segments").alias("segments")))


def top_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one, by exact inner product."""
    return topk.top_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def _round_trip_digests(coded: DataFrame) -> DataFrame:
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))


def piece_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return _round_trip_digests(wordpieces.pieces_round_trip(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model")))


def byte_pair_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return _round_trip_digests(bytepairs.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out_bucket: int | None = None) -> toxicity.ToxicityModel:
    """Learn toxicity from the labelled documents, leaving out one of three buckets of ids if asked to."""
    if held_out_bucket is not None:
        docs = docs.where(_bucket(F.col("doc_id"), 3) != held_out_bucket)
    return toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels), distinct=True)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, read_table(spark, data_dir, "labels"), 1))
    return scored.select("doc.doc_id", F.coalesce(_bucket(F.col("doc.doc_id"), 3) == 1, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def warc_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back; equal payloads are stored once."""
    path = scratch_path(spark, "archives")
    warc.write_archive(read_table(spark, data_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, "^urn:page:([0-9-]+)$", 1)
    digest = F.when(F.col("record_type") == "revisit", F.col("payload_digest")).otherwise(F.sha2("payload", 256))
    return warc.read_archive(spark, path).select(
        F.nullif(page("record_id"), F.lit("")).cast("long").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
        "record_type", page("refers_to").cast("long").alias("refers_to"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with its host's verdict taken into account."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))
