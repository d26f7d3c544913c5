"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root): ``docs`` is what the stage before it kept, and ``root`` the folder
with the other tables.  :func:`run` writes each stage's result to the shared folder and reads it back, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.mixture import mixed_documents, prose_weight
from eventide.llm.packing import pack, token_pieces
from eventide.llm.quality import train_quality
from eventide.llm.secrets import redact_secrets
from eventide.llm.simhash import drop_near_duplicates
from eventide.llm.tables import corpus, keep_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = train_quality(docs, corpus(spark, root, "labels"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def replace_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of secret in place of each secret; all documents stay."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out sources to their target shares, better texts first."""
    return mixed_documents(docs, quality=prose_weight(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack(token_pieces(docs, os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", replace_secrets),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = corpus(spark, root)
    for name, stage in STAGES[:-1]:
        docs = keep_table(stage(spark, docs, root), name)
    return STAGES[-1][1](spark, docs, root)
