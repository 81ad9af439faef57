"""Token ids of whole texts as Arrow lists, each distinct word encoded once while it stays in use.

Tokenizers never join characters across certain borders, such as the one before a
space, so a text's ids are those of its words in order.  Words that come again are
looked up; only new ones reach the tokenizer.
"""

from __future__ import annotations

import contextlib
import gc
import re
from typing import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HELD_WORDS = 150_000
JOINED_WORDS = 256
# INNER marks a word that doesn't begin with a space, BETWEEN parts words; neither byte occurs in UTF-8.
INNER, BETWEEN = b"\xff", b"\xfe"


@contextlib.contextmanager
def without_cycle_search() -> Iterator[None]:
    """Pause the search for cyclic garbage, which would visit all held words each time; for code that makes no cycles."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class WordCache:
    """Encodes texts word by word; a word is what stands between two spaces, with the space before it.

    ``odd`` finds texts in which words can't be told that way; ``parts`` cuts those
    into whatever is encoded separately.  ``learn`` encodes a list of new words to
    32-bit ids.
    Words are held in two generations: when the younger is full, the older one is
    given up, less the words that were used again since.
    """

    def __init__(self, odd: re.Pattern, parts: Callable[[str], list[str]], learn: Callable[[list[str]], list[bytes]], held: int = HELD_WORDS):
        self.odd, self.parts, self.learn, self.held = odd, parts, learn, held
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def split(self, text: str) -> bytes:
        """The text's words, less the space that each begins with, and ``BETWEEN`` after each but the last."""
        if self.odd.search(text):
            return BETWEEN.join([part[1:].encode() if part[0] == " " else INNER + part.encode() for part in self.parts(text)])
        return INNER + text.encode().replace(b" ", BETWEEN)

    @without_cycle_search()
    def encode(self, texts: list[str]) -> pa.ListArray:
        """One list of 32-bit ids per text; each distinct word in them is looked up once."""
        words, joined = distinct_words(pc.split_pattern(pa.array(map(self.split, texts), pa.binary()).view(pa.string()), BETWEEN), BETWEEN)
        inner, between = (sign.decode(errors="surrogateescape") for sign in (INNER, BETWEEN))
        distinct = joined.decode(errors="surrogateescape").split(between)
        if len(self.known) > self.held:
            self.known, self.older = {}, self.known
        new = [w for w in distinct if w not in self.known]
        again = {w: self.older[w] for w in new if w in self.older}
        self.known |= again
        if new := [w for w in new if w not in again]:
            whole = [w[1:] if w[:1] == inner else " " + w for w in new]
            self.known.update(zip(new, self.learn(whole)))
        coded = joined_bytes(pa.array([self.known[w] for w in distinct], pa.binary()), words)
        sizes = pc.binary_length(coded).to_numpy() // 4
        return lists(sizes, np.frombuffer(coded.buffers()[2] or b"", np.int32, int(sizes.sum())))


def distinct_words(words: pa.ListArray, between: bytes) -> tuple[pa.ListArray, bytes]:
    """Lists of words as places among the distinct ones, and these joined by ``between``, which no word holds."""
    found = words.flatten().view(pa.binary()).dictionary_encode()
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(found.dictionary)], found.dictionary), between)
    return pa.ListArray.from_arrays(words.offsets, found.indices), joined[0].as_py()


def encode_joined(processor, words: list[str], border: str) -> list[bytes]:
    """32-bit ids of every word, many words encoded in one call with ``border`` between them.

    ``border`` must be a character that is always one token by itself; words that hold it are encoded alone.
    """
    [sign] = processor.encode(border)
    coded = dict.fromkeys(words, b"")
    plain = [word for word in coded if word and border not in word]
    for i in range(0, len(plain), JOINED_WORDS):
        part = plain[i:i + JOINED_WORDS]
        ids = np.array(processor.encode(border.join(part)), np.int32)
        data, start = ids.tobytes(), 0
        for word, end in zip(part, [*(4 * np.flatnonzero(ids == sign)).tolist(), len(data)]):
            coded[word] = data[start:end]
            start = end + 4
    for word in coded:
        if border in word:
            coded[word] = np.array(processor.encode(word), np.int32).tobytes()
    return [coded[word] for word in words]


def portions(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``size`` bytes, one row at least, to bound what is made of each."""
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))


def joined_bytes(table: pa.BinaryArray, ids: pa.ListArray) -> pa.BinaryArray:
    """The bytes of each list's tokens, joined; ``table`` holds those of every id.

    Taken tokens lie next to each other in memory, so the lists' borders are all that is computed.
    """
    taken = table.take(ids.flatten())
    if not len(taken):
        return pa.array([b""] * len(ids), pa.binary())
    ends = np.frombuffer(taken.buffers()[1], np.int32)
    borders = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy())))]
    return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(borders), taken.buffers()[2]])


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts, null ones as empty."""
    return pc.fill_null(batch.column(column).cast(pa.string()), "").to_pylist()
