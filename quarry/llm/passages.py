"""Removal of passages that occur more than once in a corpus, to the byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts anywhere else.  Comparing every
such string would move many times the corpus, so each one is first known by an anchor: of the shorter
strings inside it, the one with the smallest hash.  Equal strings have equal anchors at the same place, so
only strings with a repeated anchor can be repeated.  Neighbouring strings mostly share an anchor and form
one stretch; stretches that are equal as a whole are repeated as a whole.  Where stretches of one anchor
differ - at the ends of a shared passage - one of each kind is cut up again by longer anchors, and what
still differs then is compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import documents, mix64, slices, text_bytes, written
from quarry.llm.shingles import powers_of_base

LENGTH = 200
ANCHOR = 50
LONGER_ANCHOR = 175
BYTES_AT_ONCE = 1 << 18
PLACE_BITS = 24


class Hashes:
    """Hashes of any parts of some bytes."""

    def __init__(self, data: np.ndarray):
        powers, self.back = powers_of_base(1 << max(18, len(data).bit_length()))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(mix64(np.arange(1, 257, dtype=np.uint64))[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix64((self.sums[last] - self.sums[first]) * self.back[first] + (last - first).astype(np.uint64))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def stretches(data: np.ndarray, starts: np.ndarray, anchor: int) -> tuple[np.ndarray, ...]:
    """Of neighbouring texts: the first and the last string of each stretch of strings with a common anchor
    (as places in ``data``), the anchors' hashes and the hashes of the whole stretches.  Texts shorter than
    ``LENGTH`` have none."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(4))
    hashes = Hashes(data)
    at = np.arange(len(data) - anchor + 1)
    grams = hashes.of(at, at + anchor)
    bits = np.uint64(max(PLACE_BITS, len(data).bit_length()))
    best = _smallest((grams >> bits << bits) | at.astype(np.uint64), LENGTH - anchor + 1)
    place = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    opens = np.append(True, place[1:] != place[:-1])
    opens[starts[starts < len(opens)]] = True
    first = np.flatnonzero(opens)
    end = starts[np.searchsorted(starts, first, side="right")] - LENGTH
    last = np.minimum(np.append(first[1:], len(place)) - 1, end)
    first, last = first[last >= first], last[last >= first]
    place = place[first]
    whole = hashes.of(first, last + LENGTH) + (place - first).astype(np.uint64)
    return first, last, grams[place].view(np.int64), whole.view(np.int64)


def _stretches_of(texts: DataFrame, anchor: int) -> DataFrame:
    """Per row of ``texts`` (id, text), its id and the lists first, last, anchor and stretch."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column("text"))
            for a, b in slices(starts, BYTES_AT_ONCE):
                own = starts[a:b + 1] - starts[a]
                first, last, *hashes = stretches(data[starts[a]:starts[b]], own, anchor)
                cuts = np.searchsorted(first, own)
                cuts[-1] = len(first)
                before = np.repeat(own[:-1], np.diff(cuts))
                lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x)) for x in (first - before, last - before, *hashes)]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), *lists], names=["id", "first", "last", "anchor", "stretch"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(found, f"id {kind}, first array<long>, last array<long>, anchor array<long>, stretch array<long>")


def _shared(parts: DataFrame) -> DataFrame:
    """Those ``parts`` whose anchor occurs more than once."""
    anchors = written(parts.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    return written(parts.join(anchors, "anchor"), "shared-anchors")


def _repeated(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of ``parts`` (row, begin, first, last, anchor, stretch), those that are repeated as a whole, and one of
    each kind where the stretches of an anchor differ."""
    parts = _shared(parts)
    kinds = written(parts.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min(F.struct("row", "begin", "first", "last")).alias("one")), "kinds")
    whole = parts.join(kinds.where("n > 1").select("anchor", "stretch"), ["anchor", "stretch"])
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    return whole.select("row", "first", "last"), written(kinds.join(several, "anchor").select("one.*"), "unsure")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their repeated parts."""
    for batch in batches:
        data, starts = text_bytes(batch.column("text"))
        parts = batch.column("parts")
        ends = np.cumsum(pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False))
        first, last = (parts.flatten().field(n).to_numpy(zero_copy_only=False) for n in (0, 1))
        removed, spans, kept, digests = [], [], [], []
        for n, (a, b) in enumerate(zip([0, *ends[:-1]], ends)):
            own = data[starts[n]:starts[n + 1]]
            if a < b:
                change = np.zeros(len(own) + 1, dtype=np.int32)
                np.add.at(change, first[a:b], 1)
                np.add.at(change, last[a:b] + LENGTH, -1)
                gone = np.cumsum(change)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[0]))
                own = own[~gone]
                kept.append(own.tobytes())
            else:
                removed.append(0)
                spans.append(0)
                kept.append(None)
            digests.append(hashlib.sha256(own).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(starts)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary()), pa.array(digests, pa.string())],
            names=["key", "n_bytes", "n_removed", "n_spans", "kept", "sha256"])


def without_repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate parts removed), ``kept`` (the bytes
    that are left, NULL where nothing went) and ``sha256`` of what is left.  NULL counts as empty.

    Which strings are repeated is judged on the texts as given; matches never cross texts.
    """
    texts = df.select(df[key].alias("key"), F.xxhash64(df[text]).alias("print"), df[text].alias("text"))
    rows = written(_stretches_of(texts.select(F.struct("key", "print").alias("id"), "text"), ANCHOR)
                   .select(F.monotonically_increasing_id().alias("row"), "id.*", "first", "last", "anchor", "stretch"), "stretches")
    names = rows.select("row", F.col("key").alias("_key"), F.col("print").alias("_print"))
    own = F.col("key").eqNullSafe(F.col("_key")) & (F.col("print") == F.col("_print"))
    listed = F.inline(F.arrays_zip("first", "last", "anchor", "stretch"))
    piece = F.substring(F.col("text").cast("binary"), F.col("first") - F.col("begin") + 1, F.col("last") - F.col("first") + LENGTH)

    def cut_up(pieces: DataFrame, anchor: int) -> DataFrame:
        """The stretches of ``pieces`` (row, begin, text), at their places in the whole texts."""
        lists = _stretches_of(pieces.select(F.struct("row", "begin").alias("id"), "text"), anchor)
        return lists.select("id.*", listed).withColumns({c: F.col(c) + F.col("begin") for c in ("first", "last")})

    whole, unsure = _repeated(rows.select("row", F.lit(0).cast("long").alias("begin"), listed))
    pieces = written(texts.join(unsure.join(names, "row"), own).select("row", F.col("first").alias("begin"), piece.alias("text")), "pieces")
    nearly, unsure = _repeated(written(cut_up(pieces, LONGER_ANCHOR), "pieces-cut-up"))
    pieces = pieces.join(unsure, ["row", "begin"]).select("row", F.col("first").alias("begin"), piece.alias("text"))
    single = _shared(written(cut_up(pieces, LENGTH).select("row", "first", "last", "anchor"), "strings")).drop("anchor")

    found = whole.unionByName(nearly).unionByName(single).join(names, "row")
    lists = found.groupBy("_key", "_print").agg(F.collect_set(F.struct("first", "last")).alias("parts"))
    return texts.join(lists, own, "left").select("key", "text", "parts").mapInArrow(
        _cut, f"key {df.schema[key].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary, sha256 string").withColumnRenamed("key", key)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere too."""
    return without_repeated_passages(documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.col("sha256").alias("kept_sha256"))
