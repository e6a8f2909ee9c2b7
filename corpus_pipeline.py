"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a table of documents, and is
written before the next one reads it:

1. documents that the quality classifier rejects go;
2. lines that repeat, up to one word, stay in the earliest document only;
3. of every group of near duplicates one document stays;
4. documents are repeated or left out so that sources meet their target weights;
5. the documents' tokens are packed into training sequences.

Rows with nulls are documents like others: null text counts as empty, a null source as
a source of its own. Texts without words are never near duplicates, and the mix may
take them or not. Repeated rows are copies, of which one stays if it has words. An
empty table of documents gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprofile.llm.compression_quality import fit_quality, labelled_texts, score_quality
from sparkprofile.llm.line_duplicates import drop_repeated_lines
from sparkprofile.llm.near_duplicates import representatives
from sparkprofile.llm.packing import pack_documents
from sparkprofile.llm.source_mix import mix_sources
from sparkprofile.llm.storage import stored_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score 0.5 or more with a classifier fitted on the labelled ones."""
    model = fit_quality(labelled_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those with no line of their own left go."""
    lines = drop_repeated_lines(docs).where("n_dropped = 0 or n_dropped < n_lines")
    return lines.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares 80% of its five-word shingles."""
    return representatives(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", keep_first_lines),
    ("near-duplicate documents", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data set; returns the packed pieces.

    What each stage kept stays in the shared folder; its working tables do not.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_result(spark, lambda: stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
