"""From raw documents to packed training sequences.

``STAGES`` are applied in order.  Each takes (spark, docs, folder) and returns
the documents it keeps, with the columns of ``docs``; the last returns the
packed pieces.  ``folder`` holds the tables that stages learn from.  Every
stage's result is written and read again, so that a lost executor costs one
stage at most.  Other columns pass through whatever they are called.  A null text
scores as an empty one; the language stage drops texts without a letter.  Repeated
rows stay together or go together.  No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendero.llm import language, packing, queries, simhash, toxicity
from tendero.session import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose probability of being toxic is below one half."""
    model = toxicity.fit_toxicity_chain(docs, queries.labels(spark, folder))
    return docs.where(toxicity.toxicity_of(docs, model)["toxic"] < queries.TOXIC)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are close enough to a language of the corpus."""
    return docs.where(~language.language_of(docs, language.fit_language_model(docs))["rejected"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs, queries.SHINGLE_WORDS, queries.MOST_BITS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json", None))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = queries.documents(spark, folder)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name)
    return docs
