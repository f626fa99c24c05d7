"""URL filtering with rules that are looked up by their rarest word.

A rule has a pattern and the literal words that every matching url must contain. Each rule is filed under
the one of its words that occurs in the fewest urls. The words of a url then fetch the few rules filed
under them, and only those rules' regular expressions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mateflow.llm.text import broadcast_small, lower_ascii

WORD_BREAK = "[^a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on host and path; ``words`` are parts of it that stand between non-word characters.

    ``prefix`` rules name a host (with all its subdomains) and the beginning of a path; they come before
    pattern rules, and the longest wins. Among pattern rules, blocking ones win.
    """
    verdict: str
    pattern: str
    words: tuple[str, ...]
    prefix: str | None = None


def prefix_rule(verdict: str, prefix: str) -> UrlRule:
    """A rule for a host, its subdomains and the paths that begin as given, such as ``example.com/en/``."""
    words = tuple(w for w in re.split(WORD_BREAK, prefix.rpartition("/")[0].lower()) if w)
    return UrlRule(verdict, rf"^(?:[^/]*\.)?\Q{prefix}\E", words, prefix)


def word_rule(verdict: str, *words: str) -> UrlRule:
    """A rule for hosts that contain the words in this order, joined by hyphens or dots."""
    return UrlRule(verdict, r"^(?:[^/]*[^a-z0-9/])?" + "[-.]".join(words) + "(?![a-z0-9])", words)


#: Sites of one market are admitted or refused as a whole, down to the language section.
SITE_RULES = [
    prefix_rule("allow", "com/"),
    prefix_rule("block", "example.com/en/"),
    prefix_rule("allow", "www.example.com/en/"),
    prefix_rule("block", "net/es/"),
    prefix_rule("block", "net/fr/"),
]

#: Host names that spam sites use.
SPAM_RULES = [
    word_rule("block", "spam"), word_rule("block", "cheap", "pills"), word_rule("block", "online", "casino"),
    word_rule("block", "free", "money"), word_rule("block", "adult"), word_rule("block", "porn"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both are empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, parts, 1)), F.regexp_extract(text, parts, 2)


def judge_urls(pages: DataFrame, rules: list[UrlRule] | None = None, default: str = "allow") -> DataFrame:
    """The verdict on each page's url: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the prefix rule that decided, or null. A url that no rule fits gets ``default``; so does a
    null url. Repeated rows each get the same verdict; an empty table gives no rows.
    """
    rules = SITE_RULES + SPAM_RULES if rules is None else rules
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    sites = parsed.where("host != '' or path != ''").select(address.alias("address")).distinct()
    words = sites.select("address", F.explode(F.array_distinct(F.split(lower_ascii(F.col("address")), WORD_BREAK))).alias("word"))

    filed = pages.sparkSession.createDataFrame(
        [(i, r.verdict, r.pattern, r.prefix, w) for i, r in enumerate(rules) for w in dict.fromkeys(r.words)],
        "number int, verdict string, pattern string, prefix string, word string")
    n = sum(len(r.words) for r in rules)
    frequency = (words.join(broadcast_small(filed.select("word").distinct(), n), "word")
                 .groupBy("word").agg(F.count("*").alias("frequency")))
    # A rule with a word that no url contains can't fit any url: the inner join leaves that word out, and
    # the rule stays filed under another of its words, where its pattern finds nothing.
    rarest = Window.partitionBy("number").orderBy("frequency", "word")
    index = (filed.join(frequency, "word").withColumn("rank", F.row_number().over(rarest)).where("rank = 1")
             .select("word", "verdict", "pattern", "prefix"))

    order = F.struct(F.coalesce(F.length("prefix"), F.lit(0)), F.col("verdict") == "block")
    judged = (words.join(broadcast_small(index, n), "word")
              .where(F.expr("address rlike pattern"))
              .groupBy("address").agg(F.max_by(F.struct("prefix", "verdict"), order).alias("best")))
    return (parsed.withColumn("address", address).join(judged, "address", "left")
            .select("page_id", "host", "path", F.col("best.prefix").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
