"""Prepare a corpus for training: from raw documents to token ids.

Each stage works on everything its predecessor kept:

1. toxic documents go;
2. of each group of near copies one document stays;
3. passages that repeat across the remaining documents stay in one of them;
4. documents are chosen, and those of scarce kinds repeated, so that domains,
   languages and sources meet their target weights;
5. the texts are encoded with a byte-level BPE vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import bpe, mixing, queries, repeats, setsketch, toxicity
from playlog.session import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    toxic = toxicity.score_toxicity(docs, model).where(F.col("score") >= queries.TOXIC_SCORE)
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    copies = setsketch.near_duplicates(docs).where(~F.col("kept"))
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier one has as well."""
    return repeats.remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen to match the target weights, one row for each epoch
    that a document takes part in."""
    chosen = mixing.mix_sources(queries.with_domain(docs), queries.MIX_LEVELS, queries.MIX_WEIGHTS)
    return docs.join(chosen.select("doc_id"), "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document."""
    return bpe.encode_documents(docs, queries.byte_bpe_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, each written to the
    shared folder and read back before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
