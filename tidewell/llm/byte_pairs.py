"""Byte-level BPE over whole texts: encoding to ids and decoding back to the same bytes.

A vocabulary of ranked byte strings is turned into a SentencePiece model: every
byte becomes one character, every token one piece, and a lower rank is a higher
score.  SentencePiece joins the pair with the highest score first, which is the
pair of the lowest rank, so it gives the ids that the ranks define.
"""

from __future__ import annotations

import base64
import functools
import re
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.subwords import WordCache, encode_joined, joined_bytes, portions, texts_of
from tidewell.llm.tables import bound_batches

# The split pattern that belongs to byte-level vocabularies of this family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BORDER = b"\xff"  # never part of UTF-8


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def as_characters(data: bytes) -> str:
    """Byte ``b`` as the character ``256 + b``; none of these is white space or a control."""
    return (np.frombuffer(data, np.uint8).astype("<u2") + 256).astype("<u2").tobytes().decode("utf-16-le")


def as_bytes(piece: str) -> bytes:
    """The inverse of :func:`as_characters`."""
    return (np.frombuffer(piece.encode("utf-16-le"), "<u2") - 256).astype(np.uint8).tobytes()


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised SentencePiece BPE model whose piece ids are the ranks, which must be 0, 1, 2, ..."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    model, tokens = ModelProto(), sorted(ranks, key=ranks.__getitem__)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("the vocabulary's ranks have gaps or repeat")
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=as_characters(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type="UNKNOWN")
    model.trainer_spec.model_type = "BPE"
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


def byte_pair_codec(ranks: dict[bytes, int], pattern: str = PATTERN) -> tuple[WordCache, pa.BinaryArray]:
    """An encoder of texts, and the bytes of every id as the model's pieces give them."""
    import regex
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
    parts = regex.compile(pattern).findall

    def learn(words: list[str]) -> list[bytes]:
        cut = list(map(parts, words))
        new = list(set().union(*cut))
        data = [part.encode() for part in new]
        # A part that is a token itself is that token, whatever its merges would give.
        ids = {part: ranks[d].to_bytes(4, "little") for part, d in zip(new, data) if d in ranks}
        rest = [i for i, part in enumerate(new) if part not in ids]
        pieces = as_characters(BORDER.join([data[i] for i in rest])).split(as_characters(BORDER))
        ids.update(zip([new[i] for i in rest], encode_joined(processor, pieces, " ")))
        return [ids[word[0]] if len(word) == 1 else b"".join([ids[part] for part in word]) for word in cut]

    tokens = pa.array([as_bytes(processor.id_to_piece(i)) for i in range(len(ranks))], pa.binary())
    # A space after other white space may belong to it.
    return WordCache(re.compile(r"\s "), parts, learn), tokens


@functools.lru_cache(maxsize=1)
def _codec(path: str, pattern: str) -> tuple[WordCache, pa.BinaryArray]:
    """One per worker process, so that the next task finds the words it knows."""
    return byte_pair_codec(read_ranks(path), pattern)


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the whole text's token ids, without special tokens.

    ``pattern`` cuts a text into the parts that are encoded separately; a part must
    end before a space that follows other characters than white space.  A null or
    empty text has no ids; other columns are ignored and repeated rows are kept.
    ``ranks_path`` must be readable on every executor.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, _ = _codec(ranks_path, pattern)
        for batch in portions(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), words.encode(texts_of(batch))], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with ``data``: the bytes that each row's ids stand for; no ids give no bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, tokens = _codec(ranks_path, pattern)
        for batch in batches:
            ids = batch.column("ids")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, joined_bytes(tokens, ids)], ["doc_id", "ids", "data"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, data binary")
