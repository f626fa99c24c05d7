"""License notices in documents, found by diagonal voting.

Every run of three words of every document is looked up among the runs of the license templates. A hit at
word ``p`` of the document and word ``t`` of a template votes for the diagonal ``p - t``: the place where
the whole template would begin. Words that were added or left out shift later votes to a neighbouring
diagonal, so diagonals that lie close together are merged into one span. A span is then verified word by
word: it counts if enough of the template's words stand in it in the template's order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mateflow.llm.text import join_documents, versioned, words_of

#: Short phrases that name a license. They count only where they stand in full.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Paragraphs of license texts and file headers that no other license shares. They count where most of their words stand.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
    "furnished to do so": "mit",
    "you may not use this file except in compliance with the License": "apache-2",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
    "\"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer": "bsd",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU": "gpl",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details": "gpl",
    "You should have received a copy of the GNU General Public License along with this program": "gpl",
    "Licensed under a Creative Commons Attribution NonCommercial": "cc-by-nc",
    "Licensed under a Creative Commons Attribution ShareAlike": "cc-by-sa",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
    "and redistribute it freely, subject to the following restrictions": "zlib",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or "
    "as a compiled binary, for any purpose, commercial or non-commercial, and by any means": "unlicense",
}

RUN = 3  # words looked up together; no template may be shorter


def template_runs(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    rows = []
    for exact, group in ((True, phrases), (False, notices)):
        for text, label in group.items():
            words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", text.lower())
            if len(words) < RUN:
                raise ValueError(f"a template needs at least {RUN} words: {text!r}")
            rows += [(text, label, exact, len(words), t, " ".join(words[t:t + RUN])) for t in range(len(words) - RUN + 1)]
    return (spark.createDataFrame(rows, "template string, label string, exact boolean, length int, t int, run string")
            .withColumn("run_hash", F.xxhash64("run")))


def _cover(hits: Column, length: Column) -> Column:
    """The share of a template's ``length`` words that stand in a span in the template's order.

    ``hits`` are the places where runs were found: ``t`` in the template, ``p`` in the document. Each run of the
    template takes its first place after that of the run before it, so a run that is only repeated counts once.
    Every place where words were added or left out counts like one more missing word.
    """
    def take(last: Column, hit: Column) -> Column:
        broken = (last["p"] >= 0) & (hit["p"] - hit["t"] != last["p"] - last["t"])
        new = F.struct(hit["t"].alias("t"), hit["p"].alias("p"),
                       (last["words"] + F.least(hit["t"] - last["t"], F.lit(RUN))).alias("words"),
                       (last["breaks"] + broken.cast("int")).alias("breaks"))
        return F.when((hit["t"] > last["t"]) & (hit["p"] > last["p"]), new).otherwise(last)

    start = F.struct(F.lit(-RUN).alias("t"), F.lit(-1).alias("p"), F.lit(0).alias("words"), F.lit(0).alias("breaks"))
    return F.aggregate(F.array_sort(hits), start, take, lambda last: last["words"] / (length + last["breaks"]))


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  max_shift: int = 3, min_cover: float = 0.6) -> DataFrame:
    """One row per license span: ``doc_id``, ``version``, ``label``, ``exact``, ``first_word``, ``cover``.

    ``cover`` tells how much of the template stands in the span, word by word and in order. Diagonals up to
    ``max_shift`` words apart are merged, for notices only.
    """
    words = versioned(docs).select("doc_id", "version", words_of(F.col("text")).alias("words"))
    runs = words.select("doc_id", "version", F.posexplode(F.transform(
        "words", lambda w, i: F.concat_ws(" ", w, *[F.get("words", i + k) for k in range(1, RUN)]))).alias("p", "found"))
    # The templates are part of the program's settings: some hundred rows.
    templates = F.broadcast(template_runs(docs.sparkSession, phrases, notices))
    votes = (runs.join(templates, (F.xxhash64("found") == templates["run_hash"]) & (F.col("found") == templates["run"]))
             .select("doc_id", "version", "template", "label", "exact", "length", "t", (F.col("p") - F.col("t")).alias("diagonal")))
    diagonals = (votes.groupBy("doc_id", "version", "template", "label", "exact", "length", "diagonal")
                 .agg(F.collect_set(F.struct("t", (F.col("diagonal") + F.col("t")).alias("p"))).alias("found")))
    in_order = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(in_order) > max_shift)
    spans = (diagonals.withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(in_order))
             .groupBy("doc_id", "version", "template", "label", "exact", "length", "span")
             .agg(_cover(F.flatten(F.collect_list("found")), F.col("length")).alias("cover"), F.min("diagonal").alias("first_word")))
    return (spans.select("doc_id", "version", "label", "exact", F.greatest("first_word", F.lit(0)).alias("first_word"),
                         "cover")
            .where(F.when(F.col("exact"), F.col("cover") == 1.0).otherwise(F.col("cover") >= min_cover)))


def scan_licenses(docs: DataFrame, **settings) -> DataFrame:
    """The licenses that each document names, one row per document.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, first and last position of the exact
    phrases (positions are null if there are none); ``base_labels``: their licenses; ``labels``: also those
    of longer notices; ``score``: the best cover of any span, 0 without one. A null or empty text has no
    words and no labels. Repeated rows each get the same result; an empty table gives no rows.
    """
    exact = F.col("exact")
    found = license_spans(docs, **settings).groupBy("doc_id", "version").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("cover").alias("score"))
    counted = versioned(docs).select("doc_id", "version", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    return join_documents(counted, found).select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"),
        F.col("first_word").cast("bigint").alias("first_word"), F.col("last_word").cast("bigint").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
