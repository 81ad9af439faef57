"""Removal of repeated lines by winnowing, with built-in DataFrame functions only.

Every window of ``window`` consecutive lines selects its smallest line hash as a
fingerprint, so any run of that length that occurs twice has a fingerprint in
common.  A window of one line makes every line a fingerprint, which finds a
repeated line between new ones too; longer windows pass over it.  Fingerprints seen once are dropped; around the others the match is
extended both ways over the windows they stand for, and each window's first
place in the corpus is found.  A window that has an earlier place is a repeat,
and overlapping repeats form the longer run that is deleted.

Every step is an aggregate with partial sums or an equi-join against one row per
fingerprint or window, so a line that a third of all documents share costs one
row per task, never pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.sinks.files import stage_table


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, although ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _written(lines: Column) -> Column:
    """Positions of the lines that are not blank."""
    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.trim(F.get(lines, i)) != "")


def _runs(hashes: Column, window: int) -> Column:
    """Every window of consecutive hashes; fewer hashes are one window."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - window, F.lit(0)))
    return F.when(F.size(hashes) > 0, F.transform(starts, lambda i: F.slice(hashes, i + 1, window)))


def _without(lines: Column, repeated: Column) -> Column:
    """The text of ``lines`` less the written lines at the positions ``repeated``."""
    def rest(written):
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.transform(repeated, lambda i: F.get(written, i)))
        text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
        return F.when(F.size(repeated) == F.size(written), "").otherwise(text)
    return _with(_written(lines), rest)


def repeated_lines(docs: DataFrame, window: int = 1) -> DataFrame:
    """``doc_key, repeated``: per document with repeats, the positions (from 0) among its written lines to delete.

    ``doc_key`` is the hash of ``doc_id`` and ``text``.  Documents come in the order
    of ``doc_id``; blank lines are passed over.
    """
    hashes = F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x))
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    places = texts.select("doc_id", "doc_key", F.posexplode(_with(hashes, lambda h: _runs(h, window))).alias("place", "run"))
    places = places.select("doc_id", "doc_key", "place", F.size("run").alias("lines"), F.array_min("run").alias("fingerprint"),
                           F.xxhash64("run").alias("extended"))
    places = stage_table(places, "line-places")
    shared = places.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    matched = places.join(shared, "fingerprint", "left_semi")
    here = F.struct("doc_id", "doc_key", "place")
    first = matched.groupBy("fingerprint", "extended").agg(F.min(here).alias("first"), F.count("*").alias("n"))
    later = matched.join(first.where("n > 1"), ["fingerprint", "extended"]).where(~here.eqNullSafe(F.col("first")))
    covered = later.select("doc_key", F.explode(F.sequence("place", F.col("place") + F.col("lines") - 1)).alias("at"))
    return covered.groupBy("doc_key").agg(F.collect_set("at").alias("repeated"))


def drop_repeated_lines(docs: DataFrame, window: int = 1) -> DataFrame:
    """``docs`` without every line, or run of ``window`` lines or more, that stands earlier in the corpus.

    Adds ``lines_removed``, replacing a column of that name, and corrects
    ``n_chars`` where there is one.  The first place of a run stays; earlier means a
    smaller ``doc_id`` (null first), or further up in the same text.  Blank lines
    neither make nor break a run and are kept.  A text with fewer written lines than
    ``window`` is a repeat only of a text with the same written lines.  A document
    that loses all its written lines keeps its row with an empty text.  Null and
    empty texts stay as they are, and equal rows get equal results.
    """
    # Only the small side is built into hash tables, so the texts are not sorted.
    found = repeated_lines(docs, window).hint("shuffle_hash")
    joined = docs.drop("lines_removed").withColumn("_key", F.xxhash64("doc_id", "text")).join(
        found.withColumnsRenamed({"doc_key": "_key", "repeated": "_repeated"}), "_key", "left")
    rest = _with(F.split("text", "\n"), lambda lines: _without(lines, F.col("_repeated")))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(rest)
    out = joined.withColumns({"text": text, "lines_removed": F.coalesce(F.size("_repeated"), F.lit(0)).cast("long")})
    if "n_chars" in docs.columns:
        same = F.col("_repeated").isNull()
        out = out.withColumn("n_chars", F.when(same, F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed")
