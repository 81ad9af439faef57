"""Corpus queries over a folder of tables, each ``(spark, root) -> DataFrame``.

Each applies one operator of this package to its whole table and reduces texts,
spans and token ids to counts and digests that can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.alignment import align_tokens, count_links, linked_ids, weigh_links
from tidewell.llm.byte_pairs import decode_ids, encode_texts
from tidewell.llm.decontaminate import find_contamination
from tidewell.llm.jaccard import similar_groups
from tidewell.llm.language import fit_languages, predict_language
from tidewell.llm.line_dedup import drop_repeated_lines
from tidewell.llm.packing import pack_pieces, tokenize_pieces
from tidewell.llm.personal_data import KINDS, find_personal_data
from tidewell.llm.ranked_search import search_documents
from tidewell.llm.substring_dedup import drop_repeated_passages
from tidewell.llm.tables import read_table
from tidewell.llm.topk import top_k
from tidewell.sinks.files import stage_table

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's set size and the smallest id among its near duplicates."""
    return similar_groups(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts and a digest of the certain spans, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    certain = F.filter("spans", lambda s: s["base"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(counted, KINDS), F.sha2(joined(certain).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they cover."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "item_id", "coverage", F.size("tiles").alias("n_tiles"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.expr("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"), F.lit(False)).alias("held_out"))
    found = predict_language(docs, fit_languages(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    pieces = tokenize_pieces(docs, tokenizer_file(TOKENIZER))
    return pack_pieces(stage_table(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents less the lines that stand earlier in the corpus."""
    return drop_repeated_lines(read_table(spark, root, "documents"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a digest of what stays of each document once repeated passages are gone."""
    kept = drop_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as counts and digests."""
    ranks = tokenizer_file(BYTE_RANKS)
    coded = decode_ids(encode_texts(read_table(spark, root, "documents"), ranks), ranks)
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("data", 256).alias("decoded_sha256"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenizers' tokens meet in every document, and how usual the linked pairs are in the whole corpus."""
    aligned = align_tokens(read_table(spark, root, "documents"), tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL))

    def size(column: str):
        return F.size(column).cast("long")
    links = stage_table(aligned.select(
        "doc_id", size("a_ids").alias("n_a"), size("b_ids").alias("n_b"), size("a_last").alias("n_groups"), size("b_last").alias("n_links"),
        F.when(F.size("a_ids") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        linked_ids("a").alias("a_ids"), linked_ids("b").alias("b_ids")), "token-links")
    return weigh_links(links, count_links(links))
