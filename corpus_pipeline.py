"""The corpus pipeline: from raw documents to encoded training text, in five stages.

Each stage gets the documents that the stage before it kept, and returns
documents with the same columns; the last returns their piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored
from ledgerflow.llm.mixing import mixed_documents
from ledgerflow.llm.pieces import default_model, encode_documents
from ledgerflow.llm.quality import fit_quality, score_quality
from ledgerflow.llm.simhash import near_duplicates
from ledgerflow.llm.toxicity import learn_toxicity, score_toxicity


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among the rejected ones. A document without an id stays."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, stored(score_toxicity(docs, model).where("toxic = 1").select("doc_id"), "toxic"))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely of poor quality than not."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, stored(score_quality(docs, model).where("predicted = 0").select("doc_id"), "poor"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return without(docs, stored(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "copies"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the mix."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document of the mix as SentencePiece ids."""
    return encode_documents(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a folder's documents; each stage's result is written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
