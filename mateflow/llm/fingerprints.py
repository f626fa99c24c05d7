"""Near-duplicate documents by SimHash fingerprints, compared bit by bit for 64 fingerprints at once.

A document's fingerprint has 64 bits: each is the majority of that bit over the hashes of all its three-word
shingles. Similar documents differ in few bits.

Two fingerprints that differ in at most ``radius`` bits agree in at least one of any ``radius + 1`` parts of
their bits, so fingerprints are only compared within buckets that agree in a part. A bucket that is still large
is divided again by the bits that its members haven't agreed on yet. After a few rounds so few bits are left
that no bucket can hold more than ``BUCKET`` different values, however many documents are alike.

Within a bucket, fingerprints are stored as bit planes: one machine word holds the same bit of 64 of them.
Comparing one fingerprint with a block of 64 adds up its planes in carry-save counters, and a block is given up
as soon as all of its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mateflow.llm.near_duplicates import components
from mateflow.llm.text import broadcast_small, scratch_path

WORDS, SEED = 3, 42
BITS = 64
BUCKET = 4096
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)


def fingerprint(text: bytes | None) -> int:
    """The majority of each bit over the hashes of all shingles, as an unsigned number; 0 without words."""
    words = (text or b"").lower().split()  # bytes: only A-Z change, and only ASCII white space separates
    runs = zip(*(words[i:] for i in range(WORDS)), strict=False) if len(words) >= WORDS else [words] if words else []
    ones, n = np.zeros(BITS, np.int64), 0
    for part in batched(runs, 1 << 16):
        hashes = np.fromiter((xxh64_intdigest(b" ".join(run), SEED) for run in part), np.uint64, len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(text.as_py()) for text in batch.column("text")), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])


def near_pairs(values: np.ndarray, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``i < j < ends[i]`` of unsigned numbers that differ in at most ``radius`` bits."""
    n = len(values)
    padded = np.zeros(-(-n // BITS) * BITS, np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)

    # Every number meets the blocks that hold later members of its bucket; all other lanes count as too far.
    row = np.arange(n)
    n_blocks = np.where(row + 1 < ends, (ends - 1) // BITS - (row + 1) // BITS + 1, 0)
    row = np.repeat(row, n_blocks)
    block = (row + 1) // BITS + np.arange(len(row)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    begin = np.maximum(row + 1 - block * BITS, 0).astype(np.uint64)
    unused = np.maximum((block + 1) * BITS - ends[row], 0).astype(np.uint64)
    far = ~((ALL << begin) & (ALL >> unused))

    # The counters start so that the first difference beyond the radius overflows the highest one.
    start = (1 << radius.bit_length()) - 1 - radius
    counters = [np.full(len(row), ALL if start >> i & 1 else 0, np.uint64) for i in range(radius.bit_length())]
    own = values[row]
    for bit in range(0, BITS, 2):
        x, y = (planes[b, block] ^ (np.uint64(0) - (own >> np.uint64(b) & ONE)) for b in (bit, bit + 1))
        both = counters[0] ^ x
        carry, counters[0] = (counters[0] & x) | (both & y), both ^ y
        for i in range(1, len(counters)):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        far |= carry
        near = far != ALL
        if near.sum() < 0.7 * len(near):
            row, block, far, own = row[near], block[near], far[near], own[near]
            counters = [c[near] for c in counters]
    at, lane = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return row[at], block[at] * BITS + lane


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Each number of a bucket with the first one that it is linked to there, directly or through others."""
    for batch in batches:
        column = batch.column("bucket")
        sizes = np.diff(column.offsets.to_numpy())
        values = column.flatten().to_numpy().view(np.uint64)
        ends = np.cumsum(sizes)
        cost = np.cumsum(sizes * (sizes // BITS + 2))
        cuts = np.unique(np.concatenate([[0], np.searchsorted(cost, np.arange(1 << 20, cost[-1], 1 << 20)) + 1, [len(sizes)]]))
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            at = ends[first] - sizes[first]
            part = values[at:ends[last - 1]]
            a, b = near_pairs(part, np.repeat(ends[first:last] - at, sizes[first:last]), radius)
            label = np.arange(len(part))
            while True:
                lower = label.copy()
                np.minimum.at(lower, b, label[a])
                np.minimum.at(lower, a, label[b])
                lower = lower[lower]
                if np.array_equal(lower, label):
                    break
                label = lower
            moved = np.nonzero(label != np.arange(len(part)))[0]
            yield pa.RecordBatch.from_arrays([pa.array(part[moved].view(np.int64)), pa.array(part[label[moved]].view(np.int64))],
                                             names=["a", "b"])


def parts(agreed: int, radius: int) -> list[int]:
    """``agreed`` and one more part of the remaining bits each, for ``radius + 1`` parts of about the same size."""
    rest = [bit for bit in range(BITS) if not agreed >> bit & 1]
    return [agreed | sum(1 << bit for bit in rest[i::radius + 1]) for i in range(radius + 1)]


def _signed(number: int) -> int:
    return number - (1 << BITS) if number >> (BITS - 1) else number


def linked_fingerprints(values: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all different values of ``fingerprint`` within ``radius`` bits of each other."""
    open_rows, masks, links = values.select("fingerprint", F.lit(0).cast("bigint").alias("agreed")), [0], None
    while True:
        finer = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)).cast("bigint"), F.array(
            *[F.lit(_signed(p)).cast("bigint") for p in parts(m, radius)]))])
        masks = sorted({p for m in masks for p in parts(m, radius)})
        placed = (open_rows.select("fingerprint", F.explode(finer[F.col("agreed")]).alias("agreed"))
                  .withColumn("key", F.col("fingerprint").bitwiseAND(F.col("agreed"))))
        large = placed.groupBy("agreed", "key").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET).drop("n").checkpoint()
        n_large = large.count()
        small = placed.join(broadcast_small(large, n_large), ["agreed", "key"], "left_anti") if n_large else placed
        found = (small.groupBy("agreed", "key").agg(F.collect_list("fingerprint").alias("bucket")).where(F.size("bucket") > 1)
                 .select("bucket").mapInArrow(lambda batches: _linked(batches, radius), "a bigint, b bigint"))
        links = found if links is None else links.union(found)
        if not n_large:
            return links
        open_rows = placed.join(broadcast_small(large, n_large), ["agreed", "key"], "left_semi").select("fingerprint", "agreed").checkpoint()


def fingerprint_components(docs: DataFrame, radius: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id``, the smallest id that a document is linked to.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and belong together if a chain
    of links connects them. Words are separated by white space; A-Z are lower-cased. A text of fewer than three
    words is one shingle; null texts and texts without words share the fingerprint 0. Every row gives one row,
    repeated rows too. Documents without an id link others, but can't name a component unless all of its members
    have none: then it is null.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "fingerprints")
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
     .mapInArrow(_fingerprint_rows, "doc_id bigint, fingerprint bigint").write.parquet(path))
    prints = spark.read.parquet(path)
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).checkpoint()
    labels = components(linked_fingerprints(groups, radius)).withColumnRenamed("node", "fingerprint")
    # Only documents that share or nearly share a fingerprint have to learn their component.
    shared = (groups.join(labels, "fingerprint", "left").where((F.col("n") > 1) | F.col("label").isNotNull())
              .select("fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label")))
    first = shared.groupBy("label").agg(F.min("first_id").alias("component_id"))
    named = shared.join(first, "label").select("fingerprint", "component_id", F.lit(True).alias("shared")).checkpoint()
    return (prints.join(broadcast_small(named, named.count()), "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col("shared"), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
