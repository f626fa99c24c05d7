"""Words of documents, and joins that bring results back to their documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mateflow.session import checkpoint_root

#: What stands between words: a word is a run of digits, lower-case ASCII letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: A side of a join is broadcast up to this many small rows (some tens of MB); larger sides are shuffled.
MAX_BROADCAST_ROWS = 500_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that no letter changes its length or meaning."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """All words of a text in order; null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def word_grams(words: Column, n: int) -> Column:
    """A 64-bit hash of the ``n`` words that begin at each position; the last ``n - 1`` hold fewer words."""
    return F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, n)]))


def versioned(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``version``, a hash of the text: rows that repeat an id with another text stay apart."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("version"))


def join_documents(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``doc_id`` (null equals null) and ``version``, keeping the left side's two columns."""
    other = right.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    on = left["doc_id"].eqNullSafe(other["_id"]) & (left["version"] == other["_version"])
    return left.join(other, on, how).drop("_id", "_version")


def broadcast_small(df: DataFrame, rows: int) -> DataFrame:
    """Mark a side of ``rows`` counted rows for broadcast if it is small; otherwise Spark shuffles it."""
    return F.broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def scratch_path(spark, purpose: str) -> str:
    """A new folder name in the cluster's shared checkpoint folder."""
    import uuid
    return f"{checkpoint_root(spark)}/mateflow_llm/{purpose}-{uuid.uuid4().hex}"


def remove_scratch(spark, path: str) -> None:
    """Remove a folder that this run wrote under a name from ``scratch_path`` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
