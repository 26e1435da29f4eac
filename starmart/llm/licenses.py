"""Licence notices in documents, found by diagonal voting.

Every run of four words of every document is looked up among the runs of four
words of known notices and licence names (names of fewer words count as one run).  A match at document word ``d`` and notice word ``n`` votes
for the diagonal ``d - n``; a notice quoted in a document gathers its votes on one
diagonal, or on neighbouring ones where words were added or left out.  A span is
accepted when its votes cover most of the notice's words, or all words of a name.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.columns import Compute, with_text_columns
from starmart.llm.words import ALPHANUMERIC, phrase_hashes, slices, split_words, window_hashes
from starmart.sources.erp import read_table

# Phrases that name a licence wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Texts of licences and of their notices, with the label each stands for.
NOTICES = [
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

# Names of licences in their usual forms.  All words must be there: the last often tells two licences apart.
NAMES = [(label, name) for label, names in {
    "mit": ["MIT License", "MIT Licence"],
    "apache-2": ["Apache License Version 2", "Apache License v2", "Apache License 2", "Apache 2.0 License",
                 "under Apache 2.0", "under the Apache 2.0"],
    "bsd": ["BSD License", "BSD 2 Clause", "BSD 3 Clause"],
    "gpl": ["GNU General Public License", "GNU GPL"],
    **{f"gpl-{n}": [f"{name} {version}" for name in ("General Public License", "GNU General Public License", "GPL", "GNU GPL")
                    for version in (f"version {n}", f"v{n}", f"v {n}", f"{n}.0")] + [f"GPLv{n}", f"GNU GPLv{n}"] for n in (2, 3)},
    **{label: [*names, *[f"GNU {name}" for name in names]] for label, names in {
        "lgpl": ["Lesser General Public License", "Library General Public License", "LGPL"],
        "agpl": ["Affero General Public License", "AGPL"]}.items()},
    **{f"{label}-{n}": [f"{name} {version}" for name in names for version in (f"version {n}", f"v{n}", f"v {n}", n if "." in n else f"{n}.0")]
       for label, names, n in [
           *[("lgpl", ["Lesser General Public License", "GNU Lesser General Public License", "LGPL", "GNU LGPL"], n) for n in ("2.1", "3")],
           ("agpl", ["Affero General Public License", "GNU Affero General Public License", "AGPL", "GNU AGPL"], "3")]},
    "mpl-2": ["Mozilla Public License Version 2", "Mozilla Public License v 2", "Mozilla Public License v2",
              "Mozilla Public License 2", "MPL 2.0"],
    "cc-by-nc": ["CC BY NC", "Creative Commons Attribution NonCommercial", "Creative Commons Attribution Non Commercial"],
    "cc-by-sa": ["CC BY SA", "Creative Commons Attribution ShareAlike", "Creative Commons Attribution Share Alike"],
    "cc-by": [f"{name} {version}" for name in ("CC BY", "Creative Commons Attribution")
              for version in ("1.0", "2.0", "2.5", "3.0", "4.0")],
}.items() for name in names]

GRAM = 4
NEIGHBOURS = 3     # words added or left out between two diagonals of one quotation
COVERED = 0.8      # share of a notice's words that its votes must cover


def notice_positions(notices: list[tuple[str, str]], names: list[tuple[str, str]]) -> list[tuple]:
    """Each run of four words of the notices and names (all words of shorter ones): its hash, notice, label,
    place, the notice's length, the length of the run and the share of words to be covered."""
    rows = []
    for number, (label, text) in enumerate([*notices, *names]):
        words = phrase_hashes(text, ALPHANUMERIC)
        width = min(GRAM, len(words))
        rows += [(gram, number, label, place, len(words), width, COVERED if number < len(notices) else 1.0)
                 for place, gram in enumerate(window_hashes(words, width).view(np.int64).tolist())]
    return rows


def _grams(docs: DataFrame, doc_id: str, known: dict[int, np.ndarray]) -> DataFrame:
    """Where runs of words stand whose hashes are ``known``, by length of the run."""
    def rolling(batches):
        for piece in slices(batches, "text"):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            for width, wanted in known.items():
                grams = window_hashes(words.hash, width)
                at = np.flatnonzero(np.isin(grams, wanted))
                at = at[words.row[at] == words.row[at + width - 1]]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(doc_id).take(pa.array(words.row[at])), pa.array(words.position()[at]),
                     pa.array(grams[at].view(np.int64))], names=[doc_id, "position", "gram"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, "text").mapInArrow(rolling, f"{doc_id} {kind}, position long, gram long")


def notice_spans(docs: DataFrame, doc_id: str = "doc_id", notices: list[tuple[str, str]] | None = None,
                 names: list[tuple[str, str]] | None = None) -> DataFrame:
    """Quoted notices and named licences: document, label, first and last word, and the share of the
    notice covered.  Rows that share an id count as one document."""
    rows = notice_positions(notices or NOTICES, names or NAMES)
    known = docs.sparkSession.createDataFrame(
        rows, "gram long, notice int, label string, place int, notice_words int, width int, least double")
    by_width = {w: np.array([r[0] for r in rows if r[5] == w], dtype=np.int64).view(np.uint64) for w in {r[5] for r in rows}}
    # The notices are a short fixed list, so their runs of words fit every task.
    votes = (_grams(docs, doc_id, by_width).join(F.broadcast(known), "gram")
             .groupBy(doc_id, "notice", "label", "notice_words", "width", "least",
                      (F.col("position") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places"), F.min("position").alias("first_word"),
                  F.max("position").alias("last_word")))
    along = Window.partitionBy(doc_id, "notice").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEIGHBOURS, F.lit(True))
    merged = (votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(along))
              .groupBy(doc_id, "notice", "label", "notice_words", "width", "least", "span")
              .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                   F.min("first_word").alias("first_word"), (F.max("last_word") + F.col("width") - 1).alias("last_word")))
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("width") - 1))))
    # Names with and without a version start at the same word: the closest and longest one counts.
    closest = Window.partitionBy(doc_id, "first_word")
    # The name of a licence can end with another's ("Lesser General Public License"): only the whole one counts.
    begun = Window.partitionBy(doc_id).orderBy("first_word").rangeBetween(Window.unboundedPreceding, -1)
    return (merged.withColumn("covered", F.size(words) / F.col("notice_words"))
            .where("covered >= least").withColumn("fit", F.struct("covered", "notice_words"))
            .withColumn("best", F.max("fit").over(closest)).where("fit = best")
            .withColumn("reached", F.max("last_word").over(begun)).where("reached is null or reached < last_word").select(doc_id, "label", "first_word", "last_word", "covered"))


def with_phrases(docs: DataFrame, keep: list[str] | None = None, phrases: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with their number of words and where the words of licence phrases stand
    together: number of places, first and last of them, and the labels."""
    wanted = phrases or PHRASES

    def prepare() -> Compute:
        looked_up = [(phrase_hashes(text, ALPHANUMERIC), label) for text, label in wanted.items()]

        def compute(texts: pa.Array) -> list[pa.Array]:
            words = split_words(texts, ALPHANUMERIC)
            n, position = words.rows, words.position()
            count, first, last = np.zeros(n, dtype=np.int64), np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            labels: list[set[str]] = [set() for _ in range(n)]
            for phrase, label in looked_up:
                at = np.flatnonzero(words.hash[:max(0, len(words.hash) - len(phrase) + 1)] == phrase[0])
                for k, word in enumerate(phrase):
                    at = at[(words.hash[at + k] == word) & (words.row[at + k] == words.row[at])]
                row = words.row[at]
                np.add.at(count, row, 1)
                np.minimum.at(first, row, position[at])
                np.maximum.at(last, row, position[at])
                for r in np.unique(row):
                    labels[r].add(label)
            none = count == 0
            return [pa.array(words.counts(), pa.int64()), pa.array(count), pa.array(first, pa.int64(), mask=none),
                    pa.array(last, pa.int64(), mask=none), pa.array([sorted(x) for x in labels], pa.list_(pa.string()))]

        return compute

    added = "n_words long, n_base long, first_word long, last_word long, phrase_labels array<string>"
    return with_text_columns(docs, "text", added, prepare, keep)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes.  Documents without any get empty
    labels and score 0; ``score`` is 1 for a named licence, else the best coverage of a notice."""
    docs = read_table(spark, folder, "documents")
    quoted = (notice_spans(docs).groupBy("doc_id")
              .agg(F.collect_set("label").alias("quoted"), F.max("covered").alias("covered")))
    labels = F.array_sort(F.array_union("phrase_labels", F.coalesce("quoted", F.array().cast("array<string>"))))
    return with_phrases(docs, ["doc_id"]).join(quoted, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", "phrase_labels").alias("base_labels"), F.concat_ws(",", labels).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("covered", F.lit(0.0))).alias("score"))
