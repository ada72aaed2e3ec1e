"""From a raw ``documents`` table to tokenized training data.

Every stage works on all rows that the one before it kept.  ``run`` writes each
stage's result as Parquet below the shared folder and reads it back, so a lost
executor or a failed stage never costs the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import contamination, jobs, mixing, near_duplicates, quality, token_shards
from roadlens.llm.storage import stored
from roadlens.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the trusted texts are the marked ones among them."""
    verdicts = quality.quality_rules(docs, jobs.marked_documents(docs, jobs.table(spark, sf_dir, "labels")), carry=True, picked=F.col("trusted"))
    return verdicts.filter("kept").select("row.*")


def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by five-word shingles."""
    groups = near_duplicates.near_duplicates(docs)
    return docs.join(groups.filter("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    leaks = contamination.benchmark_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose token shares follow the flattened source, language and topic shares."""
    drawn = mixing.mixed(docs, mixing.text_form(docs["text"]))
    return docs.join(drawn.filter("kept").select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token shards of all documents, listed per document as the shards hold them."""
    path = run_dir(spark, "corpus_tokens")
    token_shards.write_shards(docs, path, token_shards.default_tokenizer())
    return token_shards.read_documents(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", single_documents),
    ("benchmark decontamination", unleaked_documents),
    ("source mixture", mixed_documents),
    ("token shards", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
