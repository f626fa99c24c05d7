"""Token ids as Parquet: encode documents, store their ids in document order, read them selectively.

A token file has one row per document and five columns, so a reader that wants only lengths or positions
never touches the ids:

- ``doc_id``: the document, ascending over all files; ``n_tokens``: how many ids it has, end id included;
- ``part`` and ``first``: the file's number and the document's first position within that file;
- ``ids``: the token ids.

Ids are dictionary encoded (a vocabulary of some ten thousand ids takes two bytes each), the sorted number
columns delta encoded. Row groups and pages are kept small, and Parquet's page index lets a reader that
filters on ``doc_id`` skip all other pages.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TOKEN_SCHEMA = "doc_id bigint, part int, first bigint, n_tokens int, ids array<int>"
BYTES_AT_ONCE = 4 << 20

PARQUET_LAYOUT = {
    "parquet.writer.version": "v2",  # delta encoding for numbers without a dictionary
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.dictionary.page.size": str(1 << 20),
    "compression": "zstd",
}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of about ``remember`` distinct words, those used last.

    For vocabularies that ignore case and drop white space: a text's ids are then those of its space-separated words in
    order. Natural text repeats its words, so most of them are looked up instead of encoded, which is
    several times faster than encoding whole texts.
    """

    def __init__(self, tokenizer, end_id: int, remember: int = 500_000):
        self.tokenizer, self.end_id, self.remember = tokenizer, end_id, remember
        vocabulary = tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # forgotten, except for words that come up again, once ``recent`` is full

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.recent) > self.remember // 2:
            self.recent, self.older = {}, self.recent
        found = list(map(self.recent.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            found[i] = self.older.pop(words[i], None)
            if found[i] is None:
                new.append(i)
            else:
                self.recent[words[i]] = found[i]
        for i, ids in zip(new, self._encode([words[i] for i in new]), strict=True):
            found[i] = self.recent[words[i]] = ids
        return found

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word. Words of letters alone are encoded many at a time and told apart by their last ids."""
        alone = [w for w in words if not w.isalpha()]
        together = [list(some) for some in batched((w for w in words if w.isalpha()), 1000)]
        coded: dict[str, bytes] = {}
        for some, e in zip(together, self.tokenizer.encode_batch_fast(list(map(" ".join, together)), add_special_tokens=False), strict=True):
            ids = np.array(e.ids, np.int32)
            ends = (4 * np.nonzero(self.ends_word[ids])[0] + 4).tolist()
            if len(ends) == len(some):
                data = ids.tobytes()
                coded.update(zip(some, map(data.__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
            else:  # the tokenizer doesn't take some character for a letter
                alone += some
        for w, e in zip(alone, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False), strict=True):
            coded[w] = array("i", e.ids).tobytes()
        return [coded[w] for w in words]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins in it (one more entry for the end)."""
        spaced = pc.replace_substring(texts.fill_null(""), "\n", " ")
        # "word, " and "word , " have the same ids, and the second has fewer distinct words. Only after a capital dotted I
        # they differ: its small form ends with a mark that isn't a letter and joins what follows.
        spaced = pc.replace_substring_regex(spaced, r"([^\PL\x{130}])([.,]) ", r"\1 \2 ")
        words = pc.split_pattern(spaced, " ")
        flat = words.flatten()  # the vocabulary ignores case, but a special token's name doesn't
        coded = pc.if_else(pc.match_substring(flat, "<|"), flat, pc.ascii_lower(flat)).dictionary_encode()
        found = self._ids(coded.dictionary.to_pylist())
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(lengths) - lengths
        vocabulary = np.frombuffer(b"".join(found), np.int32)

        word = coded.indices.to_numpy(zero_copy_only=False)
        counts = lengths[word]
        ends = np.cumsum(counts)
        ids = vocabulary[np.repeat(begins[word] - (ends - counts), counts) + np.arange(counts.sum())]
        text_ends = np.concatenate([[0], ends])[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return np.insert(ids, text_ends[1:], self.end_id), text_ends + np.arange(len(text_ends))


@lru_cache(maxsize=1)
def _word_encoder(tokenizer_file: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker, so tasks that follow each other share the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer
    return WordEncoder(Tokenizer.from_file(tokenizer_file), end_id)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch with some MB of text at a time; a longer text comes alone."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, side="right")))
        yield batch.slice(at, to - at)
        at = to


def _encoder(tokenizer_file: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_encoder(tokenizer_file, end_id)
        part, first = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in _portions(batch):
                ids, begins = encoder(rows.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)),
                     pa.array(first + begins[:-1]), pa.array(np.diff(begins).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids))],
                    names=["doc_id", "part", "first", "n_tokens", "ids"])
                first += len(ids)
    return encode


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write them as token files under ``path``, a new folder.

    Documents are range partitioned by id, so files follow each other in id order. A null text counts as
    empty: it has the end id alone. Repeated rows are kept, next to each other. An empty table gives files
    without rows. ``tokenizer_file`` must be readable by the executors.
    """
    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encoder(tokenizer_file, end_id), TOKEN_SCHEMA)
     .write.options(**PARQUET_LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKEN_SCHEMA).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        offsets = ids.offsets.to_numpy()
        data = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), batch.column("first"),
             pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
            names=["doc_id", "part", "first", "n_tokens", "ids_crc32"])


def token_index(tokens: DataFrame) -> DataFrame:
    """Where each document's ids stand in the concatenation of all files, with a checksum of the ids.

    Returns ``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers). Only file totals, one row per file, pass through one task.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")))
    sums = tokens.mapInArrow(_checksums, "doc_id bigint, part int, first bigint, n_tokens bigint, ids_crc32 bigint")
    return sums.join(files, "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
