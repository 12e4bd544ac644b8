"""Corpus queries: functions of (spark, folder) over the tables of a data folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``embeddings`` (vec_id, embedding), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html) as Parquet.
``tokenizers`` is the folder with the tokenizer files; it defaults to the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendero.llm import (ball_tree, byte_bpe, language, merkle, nearest, packing, quality, resampling,
                         sharding, simhash, toxicity, url_filter, word_pieces)
from tendero.llm.sampling import id_remainder

SHARDS = 8
GOOD = 0.3
TOXIC = 0.5
SHINGLE_WORDS, MOST_BITS = 3, 3
URL_RULES = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"),
             url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"),
             url_filter.Rule("block", "net", "/fr/")]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def tokenizer_file(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of nearly equal byte size."""
    shards = sharding.shard_by_bytes(documents(spark, folder), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all documents and of an edited copy of each.

    ``first_edit`` is the number of the first paragraph that the edit changed.
    """
    trees = merkle.compare_with_edits(documents(spark, folder))
    tree, edited, following = (F.col(c) for c in ("tree", "edited_tree", "next_tree"))
    return trees.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        merkle.root(tree).alias("fingerprint"), merkle.root(edited).alias("edited_fingerprint"),
        merkle.likeness(tree, edited).alias("near_edited"),
        merkle.likeness(tree, following).alias("near_next"),
        merkle.first_difference(tree, edited).alias("first_edit"))


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level BPE ids of all documents and the bytes they decode to, as checksums."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode_documents(documents(spark, folder), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents; one fold of four is kept out of the training.

    ``rejected`` marks texts too far from every language.
    """
    docs = documents(spark, folder).withColumn("held_out", id_remainder(F.col("doc_id"), 4) == 2)
    model = language.fit_language_model(docs.where(~F.col("held_out")))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), model).select(
        "doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score",
        "language.rejected")


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words, greedy word pieces and unknown words of all documents."""
    return word_pieces.count_tokens(documents(spark, folder),
                                    tokenizer_file("piece_bpe_32k.model", tokenizers))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of all documents and the group of near-duplicates each is in."""
    return simhash.near_duplicates(documents(spark, folder), SHINGLE_WORDS, MOST_BITS)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents; one fold of five is kept out of the training."""
    docs = documents(spark, folder)
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = quality.fit_quality_model(docs, labels(spark, folder).where(~held_out))
    return quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"),
                                 model).select(
        "doc_id", "held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def pack_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, tokenised, in few sequences of at most 4096 tokens."""
    return packing.pack_documents(documents(spark, folder),
                                  tokenizer_file("word_bpe_49k.json", tokenizers))


def match_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others.

    Components are rounded down to 1/256.  Vectors that are null or hold a null
    or a value that isn't finite take no part.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = (spark.read.parquet(f"{folder}/embeddings.parquet").where(finite)
               .select("vec_id", whole.alias("vector")))
    return nearest.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents: a probability per category and the decision."""
    docs = documents(spark, folder)
    model = toxicity.fit_toxicity_chain(docs, labels(spark, folder))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", *(F.col(f"toxicity.{c}").alias(f"p_{c}") for c in toxicity.CATEGORIES),
        (F.col("toxicity.toxic") >= TOXIC).cast("int").alias("toxic"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their weight towards the benchmark texts, a tenth of them drawn by it."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return resampling.resample_towards(documents(spark, folder), target).select(
        "doc_id", "n_features", "weight", "score", "rank")


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark text best, by weighted terms."""
    return ball_tree.rank_documents(documents(spark, folder),
                                    spark.read.parquet(f"{folder}/benchmark.parquet"))


def filter_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules on its address and on those of its aliases."""
    return url_filter.filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), URL_RULES)
