"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, as a Parquet table,
and all but the last return them with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridfleet.llm.bpe import encode_documents, load_vocabulary
from gridfleet.llm.decontamination import drop_contaminated
from gridfleet.llm.exact_dedup import drop_copies
from gridfleet.llm.language import keep_known_languages
from gridfleet.llm.near_dedup import drop_near_copies
from gridfleet.llm.tables import read_corpus
from gridfleet.session import job_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return keep_known_languages(docs)


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as in a training file."""
    return encode_documents(docs, load_vocabulary(spark), decode=False)


STAGES = [
    ("language", known_language),
    ("exact dedup", distinct_text),
    ("near dedup", distinct_content),
    ("decontamination", clean_of_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``sf_dir``; each result is written to a fresh shared folder."""
    folder = job_dir(spark, "corpus-pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
