"""Queries over a folder of tables: each applies one operator to its table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import alignment, bpe, chat, html_text, lm_scores, mixing, packing, repeats, setsketch, toxicity, vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe_file() -> str:
    """The byte-level BPE tokenizer below the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_bpe_file() -> str:
    """The sentence-piece model below the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies by its two-word shingles."""
    return setsketch.near_duplicates(_table(spark, folder, "documents"), shingle_words=2, percent=80)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: a quarter of all."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on all but the held-out documents; the class prior is the share
    of toxic ones among their labels."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return toxicity.train_toxicity(documents.where(~held_out()), known.where("toxic = 1"), prior)


TOXIC_SCORE = 0.3


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; from TOXIC_SCORE on it counts as toxic."""
    documents = _table(spark, folder, "documents")
    model = toxicity_model(documents, _table(spark, folder, "labels"))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    tokenizer_file = byte_bpe_file()
    encoded = bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_file)
    return bpe.decode_documents(encoded, tokenizer_file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


# The mix aimed at: shares among siblings at each level of the tree.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = {
    "domain": {"note": 1.0, "article": 6.0, "long read": 3.0},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0},
}


def with_domain(documents: DataFrame) -> DataFrame:
    """Add ``domain``: the kind of text by its length."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return documents.withColumn("domain", F.when(length < 1_000, "note").when(length < 10_000, "article").otherwise("long read"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents and epochs that bring the corpus to the target mix."""
    return mixing.mix_sources(with_domain(_table(spark, folder, "documents")), MIX_LEVELS, MIX_WEIGHTS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeats.repeated_passages(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vectors.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_copies_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vectors.near_copies(_table(spark, folder, "embeddings"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, rendered once for each participant."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled as good."""
    good = _table(spark, folder, "labels").where("quality = 1")
    return lm_scores.score_difference(_table(spark, folder, "documents"), good)


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers answer to each other in every document."""
    return alignment.align_tokens(_table(spark, folder, "documents"), byte_bpe_file(), piece_bpe_file())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens that hold the sources
    in their shares; each piece with a checksum of its ids."""
    packed = packing.pack_sources(_table(spark, folder, "documents"), byte_bpe_file())
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source"
    )
