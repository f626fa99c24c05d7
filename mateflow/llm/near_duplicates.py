"""Near-duplicate documents by ProbMinHash.

A document is the weighted set of its five-word shingles. Each shingle arrives at random times, the heavier
the more often, and each arrival goes to a random register; a register keeps the shingle that reached it
first. Once a shingle's next arrival is later than every register's first one, it is done. Two documents
agree in a register with a probability equal to the probability Jaccard similarity of their sets.

A document that repeats shingles also gets registers in which all of its shingles weigh the same, so that a
passage that one copy repeats many times doesn't hide how similar the sets are.

Registers are joined into bands. Documents that share a band are candidates, and candidates are verified on
their whole texts. Copies of one text count as one document throughout. Documents that are linked directly
or through others form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mateflow.llm.text import scratch_path, words_of
from mateflow.session import checkpoint_root

WORDS = 5
BANDS, ROWS = 26, 6  # at similarity 0.8 a pair shares no band with probability 0.0004


def shingles(words: Column, hashed=F.xxhash64) -> Column:
    """Hashes of all runs of ``WORDS`` words; a shorter text is one shingle."""
    runs = F.transform(words, lambda w, i: hashed(w, *[F.get(words, i + k) for k in range(1, WORDS)]))
    return F.slice(runs, 1, F.greatest(F.size(words) - WORDS + 1, F.lit(1)))


def _mix(x: np.ndarray) -> np.ndarray:
    """A well mixed 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signatures(elements: np.ndarray, offsets: np.ndarray, registers: int = BANDS * ROWS) -> np.ndarray:
    """One row of ``registers`` shingle hashes per document; document ``d`` has ``elements[offsets[d]:offsets[d + 1]]``.

    A shingle that occurs ``n`` times weighs ``1 + ln n``. Documents without shingles get zeros.
    """
    n_docs = len(offsets) - 1
    doc = np.repeat(np.arange(n_docs), np.diff(offsets))
    order = np.lexsort((elements, doc))
    doc, element = doc[order], elements[order].astype(np.uint64)
    first = np.nonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (element[1:] != element[:-1])]))[0] if len(doc) else order
    weight = 1 + np.log(np.diff(np.append(first, len(doc))))
    doc, element = doc[first], element[first]

    arrival = np.full(n_docs * registers, np.inf)
    winner = np.zeros(n_docs * registers, np.uint64)
    state, time = element, np.zeros(len(element))
    while len(doc):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + 0.5) / 2.0 ** 53) / weight
        place = doc * registers + (_mix(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(arrival, place, time)
        won = arrival[place] == time
        winner[place[won]] = element[won]
        last = arrival.reshape(n_docs, registers).max(axis=1)
        going = time < last[doc]
        doc, element, weight, state, time = doc[going], element[going], weight[going], state[going], time[going]
    return winner.reshape(n_docs, registers)


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash per band and document; equal only for equal registers of the same band."""
    rows = signature.reshape(len(signature), BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for row in range(ROWS):
        key = _mix(key * np.uint64(31) + rows[:, :, row])
    return key.view(np.int64)


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            runs = part.column("shingles")
            offsets = runs.offsets.to_numpy() - runs.offsets[0].as_py()
            keys = bands(signatures(runs.flatten().to_numpy(), offsets))
            keys = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("node"), keys], names=["doc_id", "node", "bands"])


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _texts(docs: DataFrame) -> DataFrame:
    """Documents with words, and ``node``, a hash that all copies of a text share."""
    words = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), words_of(F.col("text")).alias("words"))
    return words.where(F.size("words") > 0).select("doc_id", "words", F.xxhash64("words").alias("node"))


def weighted_and_plain(texts: DataFrame) -> DataFrame:
    """Each document with all of its ``shingles`` and, if some repeat, once more with each of them once.

    Documents without repeated shingles weigh them equally anyway, so any two documents can meet by equal weights.
    """
    both = F.array_distinct(F.array("shingles", F.array_distinct("shingles")))
    return texts.select("doc_id", "node", F.explode(both).alias("shingles"))


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those pairs ``a``, ``b`` whose shingle sets have at least this Jaccard similarity."""
    a = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    b = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    # The sizes alone rule out most pairs that can't be similar enough.
    small, large = F.least(F.size("a_set"), F.size("b_set")), F.greatest(F.size("a_set"), F.size("b_set"))
    return (pairs.join(a, "a").join(b, "b").where(small >= large * similarity)
            .where(common >= similarity * (small + large - common)).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that it is linked to directly or through others.

    Each round gives every node the smallest label around it and then that label's own label, so labels
    travel twice as far each time. Only the number of changes reaches the driver.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")).checkpoint()
    while True:
        around = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        nearer = labels.join(around, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = (nearer.join(further, "label", "left")
                 .select("node", "old", F.least("label", "next").alias("label")).checkpoint())
        if moved.where("label != old").isEmpty():
            return moved.select("node", "label")
        labels = moved.select("node", "label")


def pairs_with_shared_edits(spokes: DataFrame, sets: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``a``, ``b`` that may still be similar after every ``node`` was compared with its ``head``.

    ``labels`` gives the components found so far; pairs within one are left out. Call the shingles in which a
    node differs from its head its edits, and let ``q = (1 - similarity) / (1 + similarity)``. Two sets are
    similar if they differ in at most ``q`` times their summed sizes. A node outside its head's component
    differs from the head in more than that, so it can only be similar to another node of the same head if
    both share edits, and the sizes say how many at least. With all edits in one order, the first shared one
    then stands early enough in both lists, so only those beginnings are joined. Edits that add a shingle come
    first, because few nodes add the same one.
    """
    q = (1 - similarity) / (1 + similarity)
    label = labels.select("node", "label")
    placed = (spokes.join(label, "node", "left")
              .join(label.select(F.col("node").alias("head"), F.col("label").alias("head_label")), "head", "left")
              .select("head", "node", F.coalesce("label", "node").alias("label"), F.coalesce("head_label", "head").alias("head_label"))
              .withColumn("outside", F.col("label") != F.col("head_label")))
    open_heads = placed.where("outside").select("head").distinct()
    own, other = F.array_except("own_set", "head_set"), F.array_except("head_set", "own_set")
    edits = (placed.join(open_heads, "head", "left_semi")
             .join(sets.select("node", F.col("shingles").alias("own_set")), "node")
             .join(sets.select(F.col("node").alias("head"), F.col("shingles").alias("head_set")), "head")
             .select("head", "node", "label", "outside", F.concat(F.array_sort(own), F.array_sort(other)).alias("edits"),
                     (q * F.size("own_set")).alias("slack"), (q * F.size("head_set")).alias("head_slack"))
             .withColumn("n", F.size("edits")))
    # How many edits a node shares at least with any similar one, and with one outside if it is outside itself.
    excess = F.col("n") - F.col("slack") - F.col("head_slack")
    least = F.greatest(F.ceil(excess / 2 - 1e-6), F.lit(1))
    usual = F.greatest(F.ceil(excess / 2 + F.col("head_slack") - 1e-6), F.lit(1))
    listed = edits.withColumn("usual", usual).select(
        "head", "node", "label", "outside", "n", "slack", "usual",
        F.posexplode(F.slice("edits", 1, F.greatest(F.col("n") - F.when(F.col("outside"), least).otherwise(usual) + 1, F.lit(0)).cast("int")))
        .alias("at", "edit"))
    listed = _stored(listed.withColumn("early", F.col("at") <= F.col("n") - F.col("usual")).drop("usual"), "edits")

    a = listed.where("outside").select(
        "head", "edit", F.explode(F.when(F.col("early"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))).alias("outside"),
        F.col("node").alias("a"), F.col("label").alias("a_label"), F.col("slack").alias("a_slack"), F.col("n").alias("a_n"), F.col("at").alias("a_at"))
    b = listed.where("early").withColumnRenamed("node", "b")
    shared = (a["a_n"] + b["n"] - a["a_slack"] - b["slack"]) / 2 - 1e-6
    met = a.join(b, (a["head"] == b["head"]) & (a["edit"] == b["edit"]) & (a["outside"] == b["outside"])
                 & (a["a_label"] != b["label"]) & (~b["outside"] | (a["a"] < b["b"]))
                 & (a["a_n"] - a["a_at"] >= shared) & (b["n"] - b["at"] >= shared))
    return met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among all documents of the same class.

    Documents are linked if the sets of their five-word shingles have a Jaccard similarity of at least
    ``similarity``; words ignore case and punctuation. A document of fewer words is one shingle. Null texts
    and texts without words are each a class of their own. Every row gives one row, repeated rows too.

    All documents of a band's bucket are first compared with one of them, its most central text: the one that
    meets the most others over all bands. Edited copies are nearest to the text that they were made from, so a
    large group of copies costs each member only a few comparisons. What these leave in separate components is
    then compared wherever the edits allow for a similar pair, so no pair of a bucket is missed.
    """
    texts = _texts(docs)
    found = _stored(weighted_and_plain(texts.select("doc_id", "node", shingles(F.col("words")).alias("shingles")))
                    .mapInArrow(_band_rows, "doc_id bigint, node bigint, bands array<bigint>"), "bands")
    first = found.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    buckets = (found.join(first, ["node", "doc_id"]).select("node", F.explode("bands").alias("band")).distinct())
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = _stored(buckets.join(sizes, "band"), "buckets")
    # The text that others were copied from shares the most and the largest buckets with them.
    central = shared.groupBy("node").agg(F.struct(F.sum("n").alias("met"), "node").alias("centrality"))
    shared = _stored(shared.join(central, "node").select("band", "node", "centrality"), "buckets")
    heads = shared.groupBy("band").agg(F.max("centrality").alias("head"))
    spokes = _stored(shared.join(heads.select("band", F.col("head.node").alias("head")), "band").where("node != head")
                     .select("head", "node").distinct(), "spokes")

    pairs = spokes.select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()
    involved = shared.select("node").distinct().join(first, "node")
    sets = _stored(_texts(docs.select("doc_id", "text").join(involved.select("doc_id").distinct(), "doc_id"))
                   .join(involved, ["node", "doc_id"])
                   .select("node", F.array_distinct(shingles(F.col("words"), F.hash)).alias("shingles"))
                   .dropDuplicates(["node"]), "shingles")
    labels = components(verified(pairs, sets, similarity))
    late = verified(pairs_with_shared_edits(spokes, sets, labels, similarity), sets, similarity)
    for end in ("a", "b"):  # the late links join whole components
        late = (late.join(labels.withColumnRenamed("node", end), end, "left")
                .withColumn(end, F.coalesce("label", end)).drop("label"))
    merged = components(late).select(F.col("node").alias("label"), F.col("label").alias("merged"))

    by_label = (found.select("doc_id", "node").join(labels, "node", "left")
                .select("doc_id", F.coalesce("label", "node").alias("label")).join(merged, "label", "left")
                .select("doc_id", F.coalesce("merged", "label").alias("label")).distinct())
    smallest = by_label.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    classes = by_label.join(smallest, "label").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).join(classes, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))
