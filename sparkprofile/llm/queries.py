"""The operators applied to whole tables of a data set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprofile.llm.compression_quality import fit_quality, labelled_texts, score_quality
from sparkprofile.llm.hidden_markov import score_texts
from sparkprofile.llm.language import fit_prototypes, identify_languages
from sparkprofile.llm.line_duplicates import drop_repeated_lines
from sparkprofile.llm.near_duplicates import near_duplicates
from sparkprofile.llm.nearest_vectors import nearest_vectors
from sparkprofile.llm.packing import pack_documents
from sparkprofile.llm.page_text import main_text
from sparkprofile.llm.quality_rules import apply_quality_rules
from sparkprofile.llm.source_mix import mixing_plan


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept away from fitting, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its text after line de-duplication, and how many lines it had and lost."""
    return drop_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def source_mixing_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a weighted mix takes of every document, with its source's size and target."""
    return mixing_plan(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats"
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(_table(spark, sf_dir, "pages"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"), with_ids=False)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from fitting."""
    docs = _table(spark, sf_dir, "documents")
    found = identify_languages(docs, *fit_prototypes(docs.where(~_held_out(4, 2))))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their word pairs, directly or over others."""
    return near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=2, min_percent=80).drop("locator")


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word and line counts, tokenizer measures and the rules' verdict for every document."""
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return apply_quality_rules(_table(spark, sf_dir, "documents")).select(*names, "band", "chars_per_token", "byte_share", "token_entropy")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document; a third of them is held out from fitting."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labelled = labelled_texts(docs, _table(spark, sf_dir, "labels").where(~_held_out(3, 1)))
    return score_quality(docs, fit_quality(labelled)).select(
        "doc_id", _held_out(3, 1).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def text_log_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of every document, by word counts and by hidden states; a fifth is held out from fitting."""
    held_out = _held_out(5, 1)
    return score_texts(_table(spark, sf_dir, "documents"), ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
