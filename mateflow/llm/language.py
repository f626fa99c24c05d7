"""Language identification by compression.

Text compresses best with a dictionary of its own language. Each language's dictionary is a sample of
labelled text. A document is compressed with every dictionary, and the smallest result names the language.
If the two smallest results are within ``MIN_MARGIN`` of each other, the document is rejected as undecided.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mateflow.llm.text import broadcast_small

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
MIN_MARGIN = 0.03  # of texts with a smaller margin, about half got a wrong label
BLOCK = 4096  # longer texts are compressed in blocks, so that the dictionary counts all the way through long ones


def normalize(text: str) -> str:
    """Lower-case words between single spaces; what isn't a letter says little about the language."""
    return f" {NOT_LETTERS.sub(' ', text.lower()).strip()} "


def sample_text(labelled: DataFrame, texts: int = 256, chars: int = 1000) -> dict[str, str]:
    """Text of each language in ``lang``, for its dictionary, the most frequent language first.

    The sample is bounded: ``texts`` excerpts of ``chars`` characters for each language, however many languages
    there are. Documents are dealt into as many slots by a hash of their id, and
    the smallest hash of each slot is taken, so the same documents always give the same sample.
    """
    drawn = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("doc_id").alias("hash"))
    slots = drawn.groupBy("lang", F.pmod("hash", F.lit(texts)).alias("slot")).agg(
        F.min("hash").alias("hash"), F.count("*").alias("n"))
    languages = slots.groupBy("lang").agg(F.sum("n").alias("docs"))
    chosen = slots.join(languages, "lang").select("lang", "docs", "hash")
    start = F.pmod("hash", F.greatest(F.length("text") - chars, F.lit(1))) + 1
    rows = (drawn.join(broadcast_small(chosen, chosen.count()), ["lang", "hash"])
            .select("lang", "docs", "hash", F.substring("text", start.cast("int"), F.lit(chars)).alias("excerpt"))
            .dropDuplicates(["lang", "hash"]).orderBy(F.desc("docs"), "lang", "hash").collect())
    sample: dict[str, str] = {}
    for row in rows:
        sample[row["lang"]] = sample.get(row["lang"], "") + normalize(row["excerpt"])
    return sample


class CompressionClassifier:
    """Compares texts with dictionaries made from ``sample``, by language; the first ones win ties."""

    def __init__(self, sample: dict[str, str], level: int = 3):
        self.languages = list(sample)
        self.compressors = [self._compressor(text, level) for text in sample.values()]

    @staticmethod
    def _compressor(text: str, level: int) -> zstandard.ZstdCompressor:
        content = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False)

    def sizes(self, text: str) -> list[int]:
        """Compressed size of the whole text with each dictionary."""
        data = normalize(text).encode()
        blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
        return [sum(len(c.compress(b)) for b in blocks) for c in self.compressors]

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, score and margin.

        The score compares the sizes as code lengths: each byte less makes a language 256 times as likely,
        tempered because neighbouring words depend on each other. The margin is the share by which the
        second smallest result is larger than the smallest.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        sizes = np.array(self.sizes(text))
        best = int(sizes.argmin())
        others = np.delete(sizes, best)
        margin = float((others.min() - sizes[best]) / others.min()) if len(others) else 1.0
        return self.languages[best], float(1 / (1 + np.exp2(-(others - sizes[best])).sum())), margin


def language_column(sample: dict[str, str]):
    """A function of a text column that gives a struct of ``lang_pred``, ``score`` and ``margin``."""
    @F.pandas_udf("lang_pred string, score double, margin double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = CompressionClassifier(sample)
        for batch in texts:
            yield pd.DataFrame(map(classifier.predict, batch), columns=["lang_pred", "score", "margin"])
    return predict


def identify_languages(docs: DataFrame, sample: dict[str, str]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``margin`` of every document, from its text alone.

    Null texts and texts without a letter are ``und``, with score 0; so is every text if ``sample`` is empty.
    Every row gives one row.
    """
    return docs.select("doc_id", language_column(sample)("text").alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, sample: dict[str, str], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows of ``docs`` whose language is clear: known, and by a margin of more than ``min_margin``."""
    found = language_column(sample)(F.col("text"))
    return docs.where((found["lang_pred"] != UNKNOWN) & (found["margin"] > min_margin))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, which no dictionary may be made from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
