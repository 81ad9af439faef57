"""Alignment of two tokenizers over the same text: where both end a token, and which tokens meet there.

Every step works on whole Arrow columns.  The token lists of a batch are flattened,
the running sum of their lengths gives each token's end in the batch's text, and a
join on these ends finds the borders that both tokenizers share.  Pairs of tokens that end together are counted with
``Table.group_by`` in every task, and Spark adds the counts up.
"""

from __future__ import annotations

import functools
import json
import re
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.byte_pairs import byte_pair_codec
from tidewell.llm.subwords import WordCache, encode_joined, joined_bytes, lists, portions, texts_of
from tidewell.llm.tables import bound_batches

PAIRS_HELD = 2_000_000
SPACE = "▁"  # stands for a space in pieces
CONTROL = "\x01"  # no piece but its own byte holds it


def read_byte_level(path: str) -> dict[bytes, int]:
    """Tokens of a byte-level vocabulary in JSON, less its added ones, with their ids as ranks.

    There, printable bytes stand for themselves and the others for the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in plain]
    byte = {b: b for b in plain} | {256 + i: b for i, b in enumerate(hidden)}
    added = {token["content"] for token in spec["added_tokens"]}
    return {bytes(byte[ord(c)] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}


def piece_codec(path: str) -> tuple[WordCache, pa.BinaryArray]:
    """Encoder of a SentencePiece model with byte fallback, and the bytes of its ids.

    The encoder adds no space before a text.  Pieces must have spaces at their start only.
    """
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    model = ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.add_dummy_prefix = False
    processor = SentencePieceProcessor(model_proto=model.SerializeToString())
    pieces = [processor.id_to_piece(i) for i in range(len(processor))]
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        raise ValueError("a piece has a space after another character")
    tokens = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
    parts = re.compile(f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+").findall
    return WordCache(re.compile(f"  |{SPACE}"), parts, lambda words: encode_joined(processor, words, CONTROL)), pa.array(tokens, pa.binary())


@functools.lru_cache(maxsize=1)
def _codecs(bytes_path: str, pieces_path: str):
    """Both tokenizers; one pair per worker process."""
    return byte_pair_codec(read_byte_level(bytes_path)), piece_codec(pieces_path)


def token_ends(ids: pa.ListArray, table: pa.BinaryArray) -> np.ndarray:
    """Where each token ends, in bytes from the first list's start."""
    return np.cumsum(pc.binary_length(table).take(ids.flatten()).to_numpy(), dtype=np.int64)


def shared_borders(a: pa.ListArray, b: pa.ListArray, a_bytes: pa.BinaryArray, b_bytes: pa.BinaryArray) -> pa.Table:
    """``doc, a, b``: tokens of both sides that end at the same byte, in text order.

    Both sides' lists must stand for the same bytes.  No token is empty, so an end occurs
    once a side, and a table with a place for every byte joins them.
    """
    a_ends, b_ends = token_ends(a, a_bytes), token_ends(b, b_bytes)
    ending = np.full(int(a_ends[-1]) + 1 if len(a_ends) else 1, -1, np.int32)
    ending[b_ends] = np.arange(len(b_ends), dtype=np.int32)
    met = ending[a_ends]
    places = np.flatnonzero(met >= 0)
    return pa.table({"doc": pc.list_parent_indices(a).to_numpy()[places], "a": places, "b": met[places]})


def _kept(ids: pa.ListArray, keep: np.ndarray) -> pa.ListArray:
    """The lists, those not kept emptied."""
    sizes = pc.list_value_length(ids).to_numpy()
    return lists(np.where(keep, sizes, 0), ids.flatten().to_numpy()[np.repeat(keep, sizes)])


@functools.lru_cache(maxsize=1)
def _signed_numbers(top: int) -> pa.BinaryArray:
    """The numbers below ``top`` in decimal, after a comma, a semicolon, a bar and no sign."""
    return pa.array([f"{sign}{i}".encode() for sign in (",", ";", "|", "") for i in range(top)], pa.binary())


def written_groups(a: pa.ListArray, b: pa.ListArray, a_last: pa.ListArray, b_last: pa.ListArray) -> pa.BinaryArray:
    """Each document's groups as ``a1,a2|b1;a3|b2,b3``: both sides' ids in decimal.

    The numbers of all documents are taken from one table in their final order, each with the sign before it.
    """
    sizes = [pc.list_value_length(x).to_numpy() for x in (a, b, a_last)]
    starts = [np.concatenate(([0], np.cumsum(n)))[:-1] for n in sizes]
    doc = np.repeat(np.arange(len(a)), sizes[2])
    ends = [last.flatten().to_numpy() + start[doc] + 1 for last, start in ((a_last, starts[0]), (b_last, starts[1]))]
    counts = [np.diff(end, prepend=0) for end in ends]  # of each group; groups follow each other without gaps
    group = [np.repeat(np.arange(len(doc)), n) for n in counts]
    before = [np.concatenate(([0], end)) for end in ends]
    place = [np.arange(len(group[0])) + before[1][group[0]], np.arange(len(group[1])) + before[0][group[1] + 1]]
    ids = [x.flatten().to_numpy() for x in (a, b)]
    top = 1 << max([0, *(int(x.max()).bit_length() for x in ids if len(x))])  # a power of two, so that batches share a table
    order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    for side, sign in ((0, 1), (1, 2)):
        signs = np.zeros(len(ids[side]), np.int64)
        signs[before[side][:-1]] = sign
        order[place[side]] = ids[side] + signs * top
    order[starts[0][sizes[0] > 0] + starts[1][sizes[0] > 0]] += 2 * top  # a document's first number has no sign
    return joined_bytes(_signed_numbers(top), lists(sizes[0] + sizes[1], order))


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_last, b_last, groups`` for every row of ``docs``.

    ``a_ids`` are the ids of a space and the text under the byte-level vocabulary in
    ``bytes_path``, ``b_ids`` those of the text under the SentencePiece model in
    ``pieces_path``, which adds that space itself.  Strings of special tokens are plain
    text.  Where tokens of both sides end at the same byte, a group ends; ``a_last`` and
    ``b_last`` hold the places, from 0, of each group's last tokens.  ``groups`` is the
    text form of :func:`written_groups`.

    A text that is null, empty or not reproduced byte for byte by both sides has empty
    lists.  Other columns are ignored and repeated rows are kept.  Both paths must be
    readable on every executor.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (a_words, a_bytes), (b_words, b_bytes) = _codecs(bytes_path, pieces_path)
        for batch in portions(batches, 1 << 19):
            texts = [" " + text for text in texts_of(batch)]
            whole = pa.array([text.encode() for text in texts], pa.binary())
            a, b = a_words.encode(texts), b_words.encode(texts)
            same = pc.and_(pc.equal(joined_bytes(a_bytes, a), whole), pc.equal(joined_bytes(b_bytes, b), whole))
            keep = pc.and_(same, pc.greater(pc.binary_length(whole), 1)).to_numpy(zero_copy_only=False)
            a, b = _kept(a, keep), _kept(b, keep)
            met = shared_borders(a, b, a_bytes, b_bytes)
            doc = met["doc"].to_numpy()
            groups = np.bincount(doc, minlength=len(a)).astype(np.int32)
            last = [lists(groups, (met[side].to_numpy() - ids.offsets.to_numpy()[doc]).astype(np.int32)) for side, ids in (("a", a), ("b", b))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), a, b, *last, written_groups(a, b, *last)],
                                             ["doc_id", "a_ids", "b_ids", "a_last", "b_last", "groups"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, a_ids array<int>, b_ids array<int>, a_last array<int>, b_last array<int>, groups binary")


def linked_ids(side: str) -> Column:
    """Ids of the tokens of side ``a`` or ``b`` that end a group; those at the same place on both sides are linked."""
    return F.transform(f"{side}_last", lambda i: F.get(f"{side}_ids", i))


def _flat(batch: pa.RecordBatch) -> pa.Table:
    """One row per link: its row in the batch and both ids."""
    a, b = batch.column("a_ids"), batch.column("b_ids")
    return pa.table({"doc": pc.list_parent_indices(a), "a_id": a.flatten(), "b_id": b.flatten()})


def count_links(links: DataFrame) -> DataFrame:
    """``a_id, b_id, links``: how often each pair of ids is linked in all rows of ``links``.

    ``links`` has the lists ``a_ids`` and ``b_ids`` of :func:`linked_ids`.

    Of two tokens that end together, one is the end of the other.  So there are no more
    pairs than the ends of both vocabularies' entries, however large the corpus.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0

        def merged() -> pa.Table:
            sums = pa.concat_tables(found).group_by(["a_id", "b_id"], use_threads=False).aggregate([("links", "sum")])
            return sums.rename_columns(["a_id", "b_id", "links"])

        for batch in batches:
            counts = _flat(batch).group_by(["a_id", "b_id"], use_threads=False).aggregate([([], "count_all")])
            found.append(counts.rename_columns(["a_id", "b_id", "links"]))
            rows += len(counts)
            if rows > PAIRS_HELD:
                found = [merged()]
                rows = 0
        if found:
            yield from merged().to_batches()

    partial = links.select("a_ids", "b_ids").mapInArrow(run, "a_id int, b_id int, links long")
    return partial.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def weigh_links(links: DataFrame, counts: DataFrame) -> DataFrame:
    """``links`` with ``n_best`` and ``count_sum`` in place of its lists ``a_ids`` and ``b_ids``.

    ``n_best`` counts the links whose pair is as frequent as any pair of the same
    ``b_id``, and ``count_sum`` adds up the pairs' counts.  ``counts`` comes from
    :func:`count_links`; its size is bounded by the vocabularies, so every task holds it.
    """
    pairs = counts.select("a_id", "b_id", "links").toArrow()
    most = pairs.group_by("b_id").aggregate([("links", "max")])
    pairs = pairs.join(most, "b_id")
    pairs = pairs.append_column("best", pc.equal(pairs["links"], pairs["links_max"]).cast(pa.int64())).select(["a_id", "b_id", "links", "best"])
    held = links.sparkSession.sparkContext.broadcast(pairs)
    others = [c for c in links.columns if c not in ("a_ids", "b_ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = _flat(batch).join(held.value, ["a_id", "b_id"], join_type="inner", use_threads=False)
            sums = met.group_by("doc", use_threads=False).aggregate([("best", "sum"), ("links", "sum")])
            out = np.zeros((2, batch.num_rows), np.int64)
            out[:, sums["doc"].to_numpy()] = sums["best_sum"].to_numpy(), sums["links_sum"].to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.select(others).columns, *map(pa.array, out)], [*others, "n_best", "count_sum"])

    return links.mapInArrow(run, links.select(others).schema.add("n_best", "long").add("count_sum", "long"))
