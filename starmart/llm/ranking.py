"""Ranked lexical search: the documents that match a query text best, by BM25 in whole numbers.

Documents are indexed in segments, each with the posting lists of its words.  A query is
answered per segment.  Sparse tables over the posting lists give the greatest impact of a
word within any interval of documents, and the weighted sum of these maxima bounds every
score in that interval.  The interval with the highest bound is split at the document of
greatest impact, which is scored exactly, until no bound reaches the scores already found.
No document is scored that cannot be among the best, and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.words import ALPHANUMERIC, slices, split_words
from starmart.operators.reuse import written
from starmart.sources.erp import read_table

TOP = 20

# A segment ends with the document that takes it beyond either number.
SEGMENT_WORDS = 1 << 21
SEGMENT_DOCS = 1 << 14

# Distinct words of the queries that are searched for in one pass over the index.
BLOCK_TERMS = 1 << 18

# Words times intervals looked at in one step.
_STEP = 1 << 13

_SEGMENT = ("ids array<long>, lengths array<long>, terms array<long>, holders array<long>, "
            "posting_doc array<int>, posting_count array<int>")


def index_segments(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as index segments: document ids and lengths in words, the segment's distinct
    words with the number of documents that hold each, and the postings word by word.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    like a-z.  Documents stand in order of their ids, those without an id last.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, row, hashes, n_docs, n_words = [], [], [], 0, 0
        for piece in slices(batches, text):
            words = split_words(piece.column(text), ALPHANUMERIC)
            ids.append(piece.column(doc_id).cast(pa.int64()))
            row.append(words.row + n_docs)
            hashes.append(words.hash.view(np.int64))
            n_docs += piece.num_rows
            n_words += len(words.hash)
            if n_words >= SEGMENT_WORDS or n_docs >= SEGMENT_DOCS:
                yield _segment(ids, row, hashes)
                ids, row, hashes, n_docs, n_words = [], [], [], 0, 0
        if n_docs:
            yield _segment(ids, row, hashes)

    return docs.select(doc_id, text).mapInArrow(build, _SEGMENT)


def stored_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index segments of ``docs`` in files of their own, so that no task holds more than a few of
    them, however many documents it reads."""
    return written(index_segments(docs, doc_id, text), "search-index", rows_per_file=1)


def _segment(ids: list[pa.Array], row: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    ids, row, hashes = pa.concat_arrays(ids), np.concatenate(row), np.concatenate(hashes)
    order = pa.compute.sort_indices(ids, null_placement="at_end").to_numpy()
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    row = place[row]
    by_term = np.lexsort((row, hashes))
    row, hashes = row[by_term], hashes[by_term]
    new_term = np.r_[True, hashes[1:] != hashes[:-1]] if len(hashes) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(new_term | np.r_[True, row[1:] != row[:-1]]) if len(hashes) else np.zeros(0, dtype=np.int64)
    of_term = np.flatnonzero(new_term[first])
    columns = [ids.take(pa.array(order)), np.bincount(row, minlength=len(order)), hashes[first][of_term],
               np.diff(np.r_[of_term, len(first)]), row[first].astype(np.int32),
               np.diff(np.r_[first, len(row)]).astype(np.int32)]
    return pa.RecordBatch.from_arrays(
        [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c if isinstance(c, pa.Array) else pa.array(c))
         for c in columns], names=["ids", "lengths", "terms", "holders", "posting_doc", "posting_count"])


def _gain(count: np.ndarray, length: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """Impact of a word on a document's score, without the word's weight: below a million."""
    norm = 75 + 25 * length * n_docs // max(n_words, 1)
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


@dataclass
class _Best:
    """The best documents found for one query so far."""
    top: int
    score: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    id: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    no_id: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=bool))

    def add(self, score: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        score, ids, no_id = np.r_[self.score, score], np.r_[self.id, ids], np.r_[self.no_id, no_id]
        best = np.lexsort((ids, no_id, -score))[:self.top]
        best = best[score[best] > 0]
        self.score, self.id, self.no_id = score[best], ids[best], no_id[best]

    def may_take(self, bound: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> np.ndarray:
        """Whether documents of these scores or less, and these ids or larger ones, can enter."""
        if len(self.score) < self.top:
            return bound > 0
        earlier = (no_id < self.no_id[-1]) | ((no_id == self.no_id[-1]) & (ids < self.id[-1]))
        return (bound > self.score[-1]) | ((bound == self.score[-1]) & earlier)


class _Lists:
    """The posting lists of one segment that any of the queries needs, with their sparse table."""

    def __init__(self, segment: dict[str, np.ndarray], ids: pa.Array, wanted: np.ndarray, n_docs: int, n_words: int):
        self.no_id = ids.is_null().to_numpy(zero_copy_only=False)
        self.ids = ids.fill_null(0).to_numpy()
        self.size = len(ids)
        kept = np.isin(segment["terms"], wanted, kind="sort")
        self.terms = segment["terms"][kept]
        holders = segment["holders"]
        postings = np.repeat(kept, holders)
        doc = segment["posting_doc"][postings].astype(np.int64)
        gain = _gain(segment["posting_count"][postings].astype(np.int64), segment["lengths"][doc], n_docs, n_words)
        holders = holders[kept]
        # Place of each posting: its list, then its document.  The last one ends every search.
        self.key = np.r_[np.repeat(np.arange(len(holders)), holders) * self.size + doc, np.iinfo(np.int64).max]
        self.gain = np.r_[gain, 0]
        # Row k holds, for each place, the greatest of 2**k impacts from there on, with its document.
        levels = int(holders.max(initial=1)).bit_length()
        self.table = np.zeros((levels, len(gain) + 1), dtype=np.int64)
        self.table[0, :-1] = gain << 32 | doc
        for k in range(1, levels):
            half = 1 << (k - 1)
            np.maximum(self.table[k - 1, :-half], self.table[k - 1, half:], out=self.table[k, :-half])

    def greatest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Greatest impact, and its document, in the stretch of each list; 0 for an empty stretch."""
        length = np.maximum(end - start, 1)
        level = np.frexp(length.astype(np.float64))[1] - 1
        found = np.maximum(self.table[level, start], self.table[level, start + length - (1 << level)])
        return np.where(end > start, found, 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: _Best) -> None:
        """Add the best documents of this segment for one query to ``best``."""
        at = np.searchsorted(self.terms, terms)
        held = at < len(self.terms)
        held[held] = self.terms[at[held]] == terms[held]
        lists, weights = at[held] * self.size, weights[held]
        if not len(lists):
            return
        low, high = np.array([0]), np.array([self.size])
        bound, split = self._bounds(np.searchsorted(self.key, lists)[None], np.searchsorted(self.key, lists + self.size)[None],
                                    weights)
        batch = max(1, _STEP // len(lists))
        while True:
            open_ = best.may_take(bound, self.ids[low], self.no_id[low])
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            if not len(low):
                return
            first = np.argpartition(-bound, batch - 1)[:batch] if len(bound) > batch else np.arange(len(bound))
            now_low, now_high, at = low[first], high[first], split[first]
            place = np.searchsorted(self.key, lists + at[:, None])
            hit = self.key[place] == lists + at[:, None]
            best.add((self.gain[place] * hit) @ weights, self.ids[at], self.no_id[at])
            left = self._bounds(np.searchsorted(self.key, lists + now_low[:, None]), place, weights)
            right = self._bounds(place + hit, np.searchsorted(self.key, lists + now_high[:, None]), weights)
            rest = np.ones(len(low), dtype=bool)
            rest[first] = False
            low = np.r_[low[rest], now_low, np.minimum(at + 1, self.size - 1)]
            high = np.r_[high[rest], at, now_high]
            bound = np.r_[bound[rest], left[0], right[0]]
            split = np.r_[split[rest], left[1], right[1]]

    def _bounds(self, start: np.ndarray, end: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = self.greatest(start, end)
        parts = (found >> 32) * weights
        main = parts.argmax(axis=1)
        return parts.sum(axis=1), found[np.arange(len(found)), main] & 0xFFFFFFFF


def _search_segments(segments: DataFrame, block, n_docs: int, n_words: int, top: int) -> DataFrame:
    """The best documents of each task's segments for every query of the broadcast ``block``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, terms, weights = block.value
        cuts = np.flatnonzero(np.r_[True, query[1:] != query[:-1], True])
        wanted = np.unique(terms)
        best = {int(query[a]): _Best(top) for a in cuts[:-1]}
        for batch in batches:
            for i in range(batch.num_rows):
                values = {name: batch.column(name).slice(i, 1).flatten() for name in batch.schema.names}
                ids = values.pop("ids")
                lists = _Lists({k: v.to_numpy() for k, v in values.items()}, ids, wanted, n_docs, n_words)
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    lists.search(terms[a:b], weights[a:b], best[int(query[a])])
        for number, found in best.items():
            if len(found.score):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.score), number)), pa.array(found.id, mask=found.no_id),
                     pa.array(found.score)], names=["query", "doc_id", "score"])

    return segments.mapInArrow(search, "query long, doc_id long, score long")


def _query_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, text):
            words = split_words(piece.column(text), ALPHANUMERIC)
            terms = pa.ListArray.from_arrays(pa.array(words.first, pa.int32()), pa.array(words.hash.view(np.int64)))
            yield pa.RecordBatch.from_arrays([piece.column(item_id), terms], names=["item_id", "terms"])

    id_type = items.schema[item_id].dataType.simpleString()
    return items.select(item_id, text).distinct().mapInArrow(split, f"item_id {id_type}, terms array<long>")


def ranked_documents(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                     text: str = "text", top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents for each text of ``items``: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Equal scores rank by ascending id, rows without an id last.  Documents that share no word
    with an item are not listed, so an item without words (or a null one) has no rows.  Rows of
    ``items`` that repeat an id and its text count once; different texts with one id are ranked
    apart.  Rows of ``docs`` that repeat are ranked each.

    The queries are searched in blocks of bounded size, each in one pass over the index.
    """
    segments = stored_index(docs, doc_id, text)
    totals = segments.select(F.expr("size(filter(lengths, n -> n > 0))").alias("docs"),
                             F.expr("aggregate(lengths, 0L, (a, n) -> a + n)").alias("words"))
    n_docs, n_words = (int(v or 0) for v in totals.agg(F.sum("docs"), F.sum("words")).first())

    queries = written(_query_terms(items, item_id, text).withColumn("query", F.monotonically_increasing_id()), "queries")
    asked = queries.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(
        F.count(F.lit(1)).alias("times"))
    held = (segments.select(F.explode(F.arrays_zip("terms", "holders")).alias("t"))
            .select(F.col("t.terms").alias("term"), F.col("t.holders").alias("holders"))
            .join(asked.select("term").distinct(), "term", "left_semi")
            .groupBy("term").agg(F.sum("holders").alias("df")))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long")
    asked = written(asked.join(held, "term").select("query", "term", (weight * F.col("times")).alias("weight")), "query-terms")

    blocks = -(-asked.count() // block_terms)
    spark, found = docs.sparkSession, []
    for number in range(blocks):
        rows = asked.where(F.pmod(F.hash("query"), F.lit(blocks)) == number).orderBy("query", "term").toArrow()
        block = spark.sparkContext.broadcast(tuple(rows.column(c).to_numpy() for c in ("query", "term", "weight")))
        found.append(written(_search_segments(segments, block, n_docs, n_words, top), "search-results"))
        block.destroy()
    if not found:
        found = [spark.createDataFrame([], "query long, doc_id long, score long")]
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(queries.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents closest in wording to each benchmark item."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


# ---- DuckDB statement of the same ranking, used to test this module ----------------

BENCHMARK_MATCHES_SQL = r"""
WITH words AS (
  SELECT row, doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT row_number() OVER () AS row, doc_id, text FROM documents)),
lengths AS (SELECT row, count(*) AS n FROM words GROUP BY row),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM lengths),
counts AS (SELECT row, doc_id, term, count(*) AS tf FROM words GROUP BY row, doc_id, term),
weights AS (SELECT term, CAST(floor(1000 * ln((2.0 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
            FROM counts, totals GROUP BY term),
asked AS (
  SELECT item_id, item, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                  '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM (SELECT row_number() OVER () AS item, item_id, text FROM (SELECT DISTINCT item_id, text FROM benchmark))),
scores AS (
  SELECT item, item_id, row, doc_id,
         CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words)))) AS BIGINT) AS score
  FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN lengths USING (row), totals
  GROUP BY item, item_id, row, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id NULLS LAST) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
