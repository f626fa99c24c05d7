"""Passages that repeat across documents, removed with a sparse suffix array.

Every passage of ``WINDOW`` bytes contains an anchor: the string of ``GRAM`` bytes with the smallest hash in
it. Equal passages have equal anchors at the same place, so only anchors that occur more than once matter,
and one suffix per anchor is enough to compare all passages around it.

The surroundings of all repeated anchors are sorted twice, once reading on from the anchor and once reading
back from it. Sorting is deep-shallow: multikey quicksort looks at the first ``SHALLOW`` bytes, and the
groups that are still equal, with their long common prefixes, are ordered by blind tries. From the common
prefixes of neighbours follows which passages are equal, and all but the earliest are removed.

An anchor may be as common as a line that every third document holds. Where many documents have the same
surroundings, each task settles its later ones itself and passes on only the earliest. The other surroundings of a
crowded anchor are dealt out by more of their bytes, in ``PARTS`` parts for as many ranges of passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mateflow.llm.text import broadcast_small
from mateflow.session import checkpoint_root

WINDOW, GRAM = 100, 32
BACK = WINDOW - GRAM  # how far before its anchor a passage may begin
SHALLOW = 48
BYTES_AT_ONCE = 2 << 20
CROWDED, PARTS = 10_000, 8
NO_ID = (1 << 63) - 1


def _sliding(op: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every ``width`` neighbours, by doubling."""
    size = 1
    while size * 2 <= width:
        x = op(x[:-size], x[size:])
        size *= 2
    return op(x[:len(x) - (width - size)], x[width - size:]) if width > size else x


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes at each place, never 0."""
    x, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < GRAM:
        x = x[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + x[size:]
        x ^= x >> np.uint64(29)
        size *= 2
    return (x * np.uint64(0xBF58476D1CE4E5B9)) | np.uint64(1)


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors in texts that stand one after another in ``data``."""
    if len(data) < WINDOW:
        return np.array([], np.int64), np.array([], np.uint64)
    hashes = _gram_hashes(data)
    lowest = _sliding(np.minimum, hashes, BACK + 1)
    inside = np.arange(len(lowest)) + WINDOW <= np.repeat(offsets[1:], np.diff(offsets))[:len(lowest)]
    lowest = np.pad(np.where(inside, lowest, 0), BACK)
    places = np.nonzero(_sliding(np.maximum, lowest, BACK + 1) == hashes)[0]
    return places, hashes[places]


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of a batch in portions of some MB, with their texts' bytes and offsets."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = min(len(texts), max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE))))
        yield batch.slice(at, to - at), data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
        at = to


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in _slices(batch, "text"):
            places, hashes = find_anchors(data, offsets)
            doc = np.searchsorted(offsets, places, side="right") - 1
            # 40 bits tell anchors apart well enough, since the bytes are compared later, and take less space in a shuffle.
            yield pa.RecordBatch.from_arrays(
                [pa.array((hashes << np.uint64(24)).view(np.int64)), *(rows.column(c).take(pa.array(doc)) for c in ("doc_id", "version")),
                 pa.array((places - offsets[doc]).astype(np.int32))], names=["gram", "doc_id", "version", "place"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each of a document's repeated anchors; ``back`` of them stand before it.

    A row stands for the passages that begin from ``low`` up to ``high`` bytes before the anchor. Rows that come later
    than another with the same surroundings are settled: they have the ``place`` and end (``back``) of what to remove,
    and no bytes.
    """
    bounds = np.linspace(0, BACK + 1, PARTS + 1).astype(np.int64)
    for batch in batches:
        for rows, data, offsets in _slices(batch, "text"):
            listed = rows.column("places")
            doc = np.repeat(np.arange(len(rows)), np.diff(listed.offsets.to_numpy()))
            coded = listed.flatten().to_numpy().astype(np.int64)
            place, crowded = coded >> 1, coded & 1 == 1
            back = np.minimum(place, BACK)
            begin = offsets[doc] + place - back
            length = np.minimum(begin + back + WINDOW, offsets[doc + 1]) - begin

            def cut(which: np.ndarray) -> pa.Array:
                ends = np.cumsum(length[which])
                chosen = data[np.repeat(begin[which] - (ends - length[which]), length[which]) + np.arange(length[which].sum())]
                return pa.Array.from_buffers(pa.binary(), len(which), [
                    None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(chosen)])

            ids, versions = (rows.column(c).to_numpy()[doc] for c in ("doc_id", "version"))
            same = cut(np.arange(len(place))).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) * (BACK + 1) + back
            order = np.lexsort((place, versions, ids, same))
            new = np.diff(same[order], prepend=-1) != 0
            settled = order[~new]
            first = order[new][np.cumsum(new) - 1][~new]
            # A repeated row of the same document is no later than the other and has the same result.
            settled = settled[(ids[settled] != ids[first]) | (versions[settled] != versions[first]) | (place[settled] != place[first])]

            kept = order[new]
            part = np.where(crowded[kept], PARTS, 1)
            kept, turn = np.repeat(kept, part), np.arange(part.sum()) - np.repeat(np.cumsum(part) - part, part)
            low = np.where(crowded[kept], bounds[turn], 0)
            high = np.where(crowded[kept], bounds[turn + 1], BACK + 1)
            some = (back[kept] >= low) & (length[kept] - back[kept] > WINDOW - high)
            kept, low, high = kept[some], low[some], high[some]

            none, at = np.zeros(len(settled), np.int64), np.concatenate([kept, settled])
            start = place[settled] - back[settled]
            whole = lambda a, b: pa.array(np.concatenate([a, b]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at]), pa.array(versions[at]), whole(place[kept], start), whole(back[kept], start + length[settled]),
                 whole(low, none), whole(high, none), pa.concat_arrays([cut(kept), pa.array([b""] * len(settled), pa.binary())])],
                names=["doc_id", "version", "place", "back", "low", "high", "around"])


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """The order of strings of equal length, by a trie that stores only where they branch.

    A new string follows the branches it can, skipping all bytes between them, to some leaf. One comparison
    with that leaf's string gives their common prefix, and so the place for the new branch.
    """
    root: list = [None, [0]]  # a leaf: None and its strings; a branch: a position and children by byte
    for i in range(1, len(strings)):
        text, path, node = strings[i], [], root
        while node[0] is not None:
            path.append(node)
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = strings[node[1][0]]
        if text == other:
            node[1].append(i)
            continue
        differ = int.from_bytes(text) ^ int.from_bytes(other)
        common = len(text) - (differ.bit_length() + 7) // 8
        node = next((n for n in path if n[0] >= common), node)
        if node[0] == common:
            node[1][text[common]] = [None, [i]]
        else:  # the old node moves below a new branch
            node[:] = [common, {other[common]: node[:], text[common]: [None, [i]]}]
    order, stack = [], [root]
    while stack:
        position, below = stack.pop()
        if position is None:
            order += below
        else:
            stack += [below[byte] for byte in sorted(below, reverse=True)]
    return order


def deep_shallow_order(strings: np.ndarray) -> np.ndarray:
    """The order of the rows of a matrix of bytes, whose width is a multiple of 8."""
    words = strings.view(">u8")
    order = np.arange(len(strings))
    open_rows, group = order.copy(), np.zeros(len(order), np.int64)  # positions in the order that aren't settled yet
    for depth in range(SHALLOW // 8):
        key = words[order[open_rows], depth].astype(np.uint64)
        turn = np.lexsort((key, group))
        order[open_rows], key = order[open_rows][turn], key[turn]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(new)
        tied = ~(new & np.append(new[1:], True))
        open_rows, group = open_rows[tied], group[tied]
        if not len(open_rows):
            return order
    for rows in np.split(open_rows, np.nonzero(np.diff(group))[0] + 1):
        members = order[rows]
        rest = np.ascontiguousarray(strings[members, SHALLOW:])
        order[rows] = members[blind_trie_order([r.tobytes() for r in rest])]
    return order


def _sorted_with_prefixes(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order, and how many bytes each row in it shares with the one before."""
    order = deep_shallow_order(strings)
    differ = strings[order[1:]] != strings[order[:-1]]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), strings.shape[1])
    return order, np.concatenate([[0], shared])


def later_passages(age: np.ndarray, back: np.ndarray, low: np.ndarray, high: np.ndarray, around: list[bytes]) -> Iterator[tuple[np.ndarray, int]]:
    """For each distance before the anchor: the rows whose passage from there on belongs to an older row as well."""
    n = len(around)
    length = np.fromiter(map(len, around), np.int64, n)
    begins = np.cumsum(length) - length
    data = np.frombuffer(b"".join(around) + bytes(WINDOW + BACK), np.uint8)
    ahead, behind = np.arange(-(-WINDOW // 8) * 8), np.arange(-(-BACK // 8) * 8)
    anchor = (begins + back)[:, None]
    on = np.where(ahead < (length - back)[:, None], data[np.minimum(anchor + ahead, len(data) - 1)], 0).astype(np.uint8)
    before = np.where(behind < back[:, None], data[np.maximum(anchor - 1 - behind, 0)], 0).astype(np.uint8)

    age_order = np.argsort(age)
    (on_order, on_shared), (before_order, before_shared) = _sorted_with_prefixes(on), _sorted_with_prefixes(before)
    same_on, same_before = np.empty(n, np.int64), np.empty(n, np.int64)
    for distance in range(BACK + 1):
        same_on[on_order] = np.cumsum(on_shared < WINDOW - distance)
        same_before[before_order] = np.cumsum(before_shared < distance)
        asked = (low <= distance) & (distance < high) & (back >= distance) & (length - back >= WINDOW - distance)
        whole = age_order[asked[age_order]]
        _, first, which = np.unique(same_on[whole] * (n + 1) + same_before[whole], return_index=True, return_inverse=True)
        yield whole[age[whole] > age[whole[first]][which]], distance


def _repeated_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges to remove. Gets all surroundings of the anchors that were dealt to this task."""
    gathered = [b for b in batches if b.num_rows]
    if not gathered:
        return
    table = pa.Table.from_batches(gathered)
    del gathered, batches
    unsettled = pc.greater(pc.binary_length(table.column("around")), 0)
    settled, table = table.filter(pc.invert(unsettled)), table.filter(unsettled)
    names = ["doc_id", "version", "begin", "end"]
    yield from settled.select(["doc_id", "version", "place", "back"]).rename_columns(names).to_batches()
    doc_ids, versions, places, back, low, high = (table.column(c).to_numpy() for c in ("doc_id", "version", "place", "back", "low", "high"))
    order = np.lexsort((places, versions, doc_ids))
    older = np.any([np.diff(c[order], prepend=c[order[:1]]) != 0 for c in (doc_ids, versions, places)], axis=0)
    age = np.empty(len(order), np.int64)
    age[order] = np.cumsum(older)  # repeated rows are equally old, so none is later than the other
    first = np.full(len(places), BACK + 1)  # smallest and largest distance of a run of repeated passages
    last = np.full(len(places), -2)
    out = []
    for rows, distance in later_passages(age, back, low, high, table.column("around").to_pylist()):
        new = rows[last[rows] != distance - 1]
        ended = new[last[new] >= 0]
        out.append((ended, first[ended], last[ended]))
        first[new] = distance
        last[rows] = distance
    rest = np.nonzero(last >= 0)[0]
    out.append((rest, first[rest], last[rest]))
    rows, near, far = (np.concatenate(c) for c in zip(*out, strict=True))
    yield pa.RecordBatch.from_arrays(
        [pa.array(doc_ids[rows]), pa.array(versions[rows]), pa.array((places[rows] - far).astype(np.int32)),
         pa.array((places[rows] - near + WINDOW).astype(np.int32))], names=names)


def cut_ranges(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left without sorted byte ranges, which may overlap, and how many runs were removed."""
    kept, at, runs = [], 0, 0
    last_end = -1
    for begin, end in ranges:
        if begin > last_end:
            runs += 1
            kept.append(data[at:begin])
        last_end = max(last_end, end)
        at = last_end
    kept.append(data[at:])
    return b"".join(kept), runs


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for text, ranges, copy in zip(*[batch.column(c) for c in ("text", "ranges", "copy")], strict=True):
            data = text.as_py().encode()
            cut = [(0, len(data))] if copy.as_py() else sorted((r["begin"], r["end"]) for r in ranges.as_py() or ())
            kept, runs = cut_ranges(data, cut)
            found.append((len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        types = pa.int64(), pa.int64(), pa.int64(), pa.string()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array([f[i] for f in found], t) for i, t in enumerate(types)]],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document without the passages that occur earlier.

    Texts are UTF-8 bytes, null is empty. A byte goes if a string of ``WINDOW`` bytes that covers it also
    begins earlier: in a document with a smaller id, or earlier in the same one. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256``. Every row gives one row;
    rows that repeat an id with the same text aren't repeats of each other and get the same result.

    Rows that share an id but not the text are documents of their own, in an order that depends on their texts;
    documents without an id come after all others.

    Whole copies are found first, by a hash of the text, and take no further part. A task then sorts the
    surroundings of the anchors dealt to it.
    """
    one = ["doc_id", "version"]
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.hash(F.coalesce("text", F.lit(""))).alias("version"))
    # Nearly all ids belong to one text. Only the others need a version to be told apart by, which costs space in every row.
    checkpoint_root(docs.sparkSession)
    shared_ids = (texts.groupBy("doc_id").agg(F.min("version").alias("low"), F.max("version").alias("high"))
                  .where("low != high").select("doc_id", F.lit(True).alias("is_shared")).checkpoint())
    texts = texts.join(broadcast_small(shared_ids, shared_ids.count()), "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("is_shared"), F.col("version")).otherwise(0).alias("version"))
    digests = texts.where(F.octet_length("text") >= WINDOW).select(*one, F.sha2("text", 256).alias("digest"))
    originals = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    copies = digests.join(originals, "digest").where("doc_id != original").select(*one, F.lit(True).alias("copy")).distinct()

    anchors = texts.mapInArrow(_anchor_rows, "gram bigint, doc_id bigint, version int, place int")
    coded = F.col("place") * 2 + (F.col("n") > CROWDED).cast("int")
    repeated = (anchors.withColumn("n", F.count("*").over(Window.partitionBy("gram"))).where("n > 1")
                .groupBy(*one).agg(F.collect_set(coded).alias("places")))
    # Left joins here and below, so that the texts are dealt out by id once, for both.
    around = (texts.join(repeated, one, "left").join(copies, one, "left_anti")
              .mapInArrow(_surroundings, "doc_id bigint, version int, place int, back int, low int, high int, around binary"))
    # What all passages of a row have in common; a settled row can go anywhere.
    shared = F.expr(f"if(length(around) = 0, cast(concat(doc_id, '-', place) as binary), substring(around, back + 1 - low, {WINDOW + 1} - high + low))")
    ranges = (around.repartition(shared).mapInArrow(_repeated_ranges, "doc_id bigint, version int, begin int, end int")
              .groupBy(*one).agg(F.collect_set(F.struct("begin", "end")).alias("ranges")))
    return (texts.join(ranges, one, "left").join(copies, one, "left")
            .mapInArrow(_digests, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))
