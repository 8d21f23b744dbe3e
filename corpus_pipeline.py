"""Turn raw documents into packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm import language, packing, privacy, simhash, toxicity
from churnscope.llm.jobs import TOXIC_SCORE, fit_toxicity, tokenizer_file
from churnscope.llm.staging import stored
from churnscope.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.35  # clean texts that quote another language score 0.45 and more


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language accounts for; without any labelled document, only the former."""
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("doc"), language.identify_language(F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang_pred") != language.UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_SCORE).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that reveal it; ``n_chars`` follows the new text."""
    text = privacy.masked(F.col("doc.text"), F.concat("found", "terms"))
    found = privacy.find_private(docs).select("doc", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their places in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("private_data", mask_private),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; every stage is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
