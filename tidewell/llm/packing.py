"""Tokenised documents packed into training sequences by bounded-space best-fit.

``tokenize_pieces`` turns every whole text into token ids and cuts only what is
longer than a sequence.  ``pack_pieces`` puts each piece into the fullest open
sequence that still has room for it.  A fixed number of sequences stay open; a
bitset keyed by free space finds the best fit in one step, and the fullest
sequence closes first when another must open.
"""

from __future__ import annotations

import functools
import os
import re
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.subwords import distinct_words, joined_bytes, without_cycle_search
from tidewell.llm.tables import bound_batches

CACHED_WORDS = 600_000
GROUP_BYTES = 1 << 21  # texts encoded together
# A comma or full stop that ends a word, where every tokenizer here starts a new token.
MARK = re.compile(rb"[,.](?<=[a-z].)(?!\S)")
PACKER_TOKENS = 1 << 24


class WordTokenizer:
    """Ids of whole texts, word by word.

    The tokenizers this serves never join characters across white space, so a
    text's ids are those of its words in order; each distinct word is encoded once
    and its ids are kept as little-endian 32-bit integers.  The tokenizer lower-cases,
    so words are told apart in lower case, unless a control string may be among them.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a run of letters
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _coded(self, texts: list[str]) -> list[bytes]:
        return [np.array(c.ids, "<u4").tobytes() for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: runs of letters in one text, cut where each ends, and the marks after them; the others one by one."""
        texts = b" ".join(words).decode("utf-8", "replace").split(" ")
        letters = [t.rstrip(string.punctuation) for t in texts]
        plain = [i for i, t in enumerate(letters) if t.isalpha()]
        [data] = self._coded([" ".join([letters[i] for i in plain])])
        ends = (np.flatnonzero(self.closes[np.frombuffer(data, "<u4")]) + 1) * 4
        if len(ends) == len(plain):
            marks = [texts[i][len(letters[i]):] for i in plain]
            distinct = list(set(marks))
            after, at = dict(zip(distinct, self._coded(distinct))), 0
            for i, end, mark in zip(plain, ends.tolist(), marks):
                self.known[words[i]] = data[at:end] + after[mark]
                at = end
        rest = [i for i, w in enumerate(words) if w not in self.known]
        self.known.update(zip([words[i] for i in rest], self._coded([texts[i] for i in rest])))

    @staticmethod
    def _prepared(data: bytes) -> bytes:
        return data if b"<|" in data else MARK.sub(rb" \g<0>", data.lower())

    @without_cycle_search()
    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of every text; each distinct word in them is looked up once, and new ones are encoded together."""
        data = pa.array(map(self._prepared, texts), pa.binary()).view(pa.string())
        words, joined = distinct_words(pc.ascii_split_whitespace(data), b" ")
        distinct = joined.split(b" ")
        if len(self.known) > CACHED_WORDS:
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        return joined_bytes(pa.array([self.known[w] for w in distinct], pa.binary()), words).to_pylist()


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that the next task finds the words it knows."""
    return WordTokenizer(path)


def tokenize_pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for every document of ``docs``.

    A document is the ids of its text followed by ``end_id``; a null or empty text
    is ``end_id`` alone.  Only documents longer than ``length`` are cut, into pieces
    of that length and a rest.  ``ids`` holds little-endian unsigned 32-bit integers.
    ``tokenizer_path`` must be readable on every executor.  Other columns are ignored
    and repeated rows are kept.
    """
    bound_batches(docs.sparkSession)
    end = np.array([end_id], "<u4").tobytes()

    def run(frames):
        tokenizer = _tokenizer(tokenizer_path)
        for frame in frames:
            for _, part in frame.groupby(np.cumsum([len(d or b"") for d in frame["data"]]) // GROUP_BYTES):
                out = []
                for doc_id, ids in zip(part["doc_id"], tokenizer.encode([bytes(d or b"") for d in part["data"]])):
                    ids += end
                    out += [(doc_id, at // (4 * length), at // 4, len(ids[at:at + 4 * length]) // 4, ids[at:at + 4 * length])
                            for at in range(0, len(ids), 4 * length)]
                yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("data")).mapInPandas(
        run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths, capacity: int, open_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece, in the order given."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free_of: dict[int, list[int]] = {}
    bits = opened = made = 0
    for i, need in enumerate(lengths):
        fit = bits >> need
        if fit:
            free = need + (fit & -fit).bit_length() - 1
        else:
            free = capacity
            if opened == open_bins:
                fullest = (bits & -bits).bit_length() - 1
                free_of[fullest].pop()
                if not free_of[fullest]:
                    bits ^= 1 << fullest
                opened -= 1
            free_of.setdefault(capacity, []).append(made)
            bits |= 1 << capacity
            made, opened = made + 1, opened + 1
        held = free_of[free]
        bins[i], offsets[i] = held.pop(), capacity - free
        if not held:
            bits ^= 1 << free
        left = free - need
        if left:
            free_of.setdefault(left, []).append(bins[i])
            bits |= 1 << left
        else:
            opened -= 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 2048, open_bins: int = 1024, packer_tokens: int = PACKER_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (its place in that sequence, gapless from 0).

    Every row has a ``length`` from 1 to ``capacity``.  Rows are dealt by a hash of
    their document and piece to packers of about ``packer_tokens`` tokens each, so
    no task grows with the table, and each packer takes them in the order of that
    hash: long and short pieces arrive mixed, so short ones fill the gaps before a
    sequence closes.  The result depends only on the rows.  An empty table gives no rows.
    """
    total = pieces.agg(F.sum("length")).first()[0] or 0
    packers = max(1, round(total / packer_tokens))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        packer = int(frame["_packer"].iloc[0])
        frame = frame.sort_values(["_hash", "doc_id", "piece", "length"]).drop(columns=["_packer", "_hash"])
        bins, frame["offset"] = best_fit(frame["length"].tolist(), capacity, open_bins)
        frame["sequence_id"] = bins * packers + packer
        return frame

    dealt = pieces.withColumn("_hash", F.xxhash64("doc_id", "piece")).withColumn("_packer", F.pmod("_hash", F.lit(packers)))
    return dealt.groupBy("_packer").applyInPandas(pack, schema)
