"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each takes what the one before kept, is
written to the shared folder and read again, so a lost executor repeats one stage
at most.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.decontaminate import drop_contaminated
from tidewell.llm.jaccard import keep_one_per_group
from tidewell.llm.language import fit_languages, predict_language
from tidewell.llm.line_dedup import drop_repeated_lines
from tidewell.llm.queries import pack_documents
from tidewell.llm.tables import read_table
from tidewell.sinks.files import stage_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; name the language of those without a label.

    If no row has a label to learn from, every language stays null.
    """
    found = predict_language(docs, fit_languages(docs)).where((F.col("lang_pred") != "und") | F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit("und")))).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines seen earlier in the corpus, and documents of which nothing is left."""
    return drop_repeated_lines(docs).where("lines_removed = 0 or text != ''").select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs).select(docs.columns)


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay out the remaining documents in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("identify_language", identify_language),
    ("remove_repeated_lines", remove_repeated_lines),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_copies", remove_benchmark_copies),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
