"""Benchmark passages in training documents, found with suffix arrays.

The training documents are searched shard by shard.  Each shard sorts its word
suffixes into a suffix array, and every suffix of every benchmark item is looked
up in it by binary search, which gives all places where the two agree for at
least a window of words; each agreement is then followed to its full length.
Suffixes whose first words start no benchmark suffix can't match and are left
out of the array, so a shard sorts a small part of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import Compute, free_name, with_text_columns
from starmart.llm.words import ALPHANUMERIC, Words, split_words, window_hashes
from starmart.sources.erp import read_table

WINDOW = 10
_LEAD = 3  # words by which suffixes are preselected
SHARD_BYTES = 1 << 20
# Benchmark words held by a task at a time; a larger benchmark takes several passes.
MOST_WORDS = 2_000_000

MATCHES = "array<struct<first:long,length:long,item_id:string>>"
_MATCH = pa.list_(pa.struct([("first", pa.int64()), ("length", pa.int64()), ("item_id", pa.string())]))


@dataclass
class Items:
    """Benchmark items as one row of word hashes, each followed by ``window`` zeros."""
    ids: list[str | None]
    item: np.ndarray      # item of each word
    words: np.ndarray     # word hashes
    starts: np.ndarray    # where the suffixes to look up start
    depth: np.ndarray     # words that must agree: the window, or a shorter item whole


def as_items(ids: list, texts: list[str | None], window: int = WINDOW) -> Items:
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    counts = words.counts()
    at = words.first[:-1] + window * np.arange(len(ids))
    flat = np.zeros(len(words.hash) + window * len(ids), dtype=np.uint64)
    place = at[words.row] + words.position()
    flat[place] = words.hash
    item = np.repeat(np.arange(len(ids)), counts + window)
    depth = np.minimum(counts, window)[words.row]
    usable = words.position() + depth <= counts[words.row]
    return Items([None if i is None else str(i) for i in ids], item, flat, place[usable], depth[usable])


def _filters(items: Items) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For 1, 2 and 3 leading words: a bit table and the sorted hashes of the
    leading words of benchmark suffixes (of shorter items for 1 and 2)."""
    out = []
    for lead in range(1, _LEAD + 1):
        own = items.starts[items.depth == lead if lead < _LEAD else items.depth >= lead]
        if len(own):
            grams = np.unique(window_hashes(items.words, lead)[own])
            bits = np.zeros(1 << 20, dtype=bool)
            bits[grams & np.uint64((1 << 20) - 1)] = True
            out.append((lead, bits, grams))
    return out


def _candidates(words: Words, filters: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    found = [np.zeros(0, dtype=np.int64)]
    for lead, bits, grams in filters:
        hashes = window_hashes(words.hash, lead)
        at = np.flatnonzero(bits[hashes & np.uint64((1 << 20) - 1)])
        at = at[grams[np.minimum(np.searchsorted(grams, hashes[at]), len(grams) - 1)] == hashes[at]]
        found.append(at[words.row[at] == words.row[at + lead - 1]])
    return np.unique(np.concatenate(found))


def _before(a: np.ndarray, b: np.ndarray, or_equal: bool) -> np.ndarray:
    """Row by row: whether the words of ``a`` sort before those of ``b``."""
    differ = a != b
    at = differ.argmax(1)
    rows = np.arange(len(a))
    return np.where(differ[rows, at], a[rows, at] < b[rows, at], or_equal)


def _search(array: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """For each row of ``wanted`` the number of rows of the sorted ``array`` before it (or up to it)."""
    low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(array))
    while (low < high).any():
        middle = np.minimum((low + high) // 2, len(array) - 1)
        right = _before(array[middle], wanted, after) & (low < high)
        low, high = np.where(right, middle + 1, low), np.where(right, high, np.minimum(middle, high))
    return low


def find_matches(words: Words, items: Items, filters: list, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """(position among all words, length, item) of each longest agreement."""
    none = np.zeros(0, dtype=np.int64)
    suffixes = _candidates(words, filters)
    if not len(suffixes):
        return none, none, none
    # Zeros, which no word hashes to, part the texts.
    at = np.arange(len(words.hash)) + window * words.row
    flat = np.zeros(len(words.hash) + window * (words.rows + 1), dtype=np.uint64)
    flat[at] = words.hash
    columns = np.arange(window)
    array = flat[at[suffixes][:, None] + columns]
    order = np.lexsort(array.T[::-1])
    array, suffixes = array[order], suffixes[order]
    places, origins = [none], [none]
    for depth in np.unique(items.depth):
        starts = items.starts[items.depth == depth]
        wanted = items.words[starts[:, None] + columns[:depth]]
        low, high = (_search(array[:, :depth], wanted, after) for after in (False, True))
        count = high - low
        places.append(suffixes[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())])
        origins.append(np.repeat(starts, count))
    place, origin = np.concatenate(places), np.concatenate(origins)
    here = at[place]
    # An agreement that also holds one word earlier is part of a longer one.
    earlier = (here > 0) & (origin > 0) & (flat[here - 1] == items.words[origin - 1]) & (flat[here - 1] != 0)
    place, here, origin = place[~earlier], here[~earlier], origin[~earlier]
    length = np.zeros(len(place), dtype=np.int64)
    going = np.arange(len(place))
    while len(going):
        a, b = flat[here[going] + length[going]], items.words[origin[going] + length[going]]
        going = going[(a == b) & (a != 0)]
        length[going] += 1
    return place, length, items.item[origin]


def item_blocks(benchmark: DataFrame, window: int = WINDOW, most_words: int = MOST_WORDS) -> Iterator[Items]:
    """The benchmark in blocks of bounded size; rows reach the driver one partition at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "") // 2 + 1  # no text has more words
        if size >= most_words:
            yield as_items(ids, texts, window)
            ids, texts, size = [], [], 0
    yield as_items(ids, texts, window)


def with_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, matches: str = "matches",
                 n_words: str = "n_words", window: int = WINDOW, most_words: int = MOST_WORDS) -> DataFrame:
    """``docs`` with its number of words and the column ``matches``: where each
    document agrees with a benchmark item for at least ``window`` words (a shorter
    item: as a whole), as first word, length in words and item id, longest
    agreements only.

    A-Z count as a-z.  Null and empty texts have no matches; an item without an
    id is reported with a null id; rows and items that repeat are each reported.  The
    benchmark is the query set: every item is compared with every document, in
    as many passes over the documents as it has blocks.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in (matches, n_words)]
    blocks = item_blocks(benchmark, window, most_words)
    block, found = next(blocks), []
    while block is not None:
        following = next(blocks, None)
        name = free_name(docs, f"{matches}_{len(found)}")
        carried = dict.fromkeys([*kept, *found, *(["text"] if following else [])])
        docs = with_text_columns(docs, "text", f"{name} struct<n_words:long,found:{MATCHES}>", _matcher(docs, block, window),
                                 list(carried), SHARD_BYTES)
        found.append(name)
        block = following
    return docs.select(*kept, F.col(found[0])["n_words"].alias(n_words),
                       F.array_sort(F.concat(*[F.col(c)["found"] for c in found])).alias(matches))


def words_hit(matches: str = "matches") -> F.Column:
    """How many words of a document lie in any of its matches."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit"))

    def add(seen: F.Column, match: F.Column) -> F.Column:
        end = match["first"] + match["length"]
        fresh = F.greatest(end - F.greatest(seen["end"], match["first"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["hit"] + fresh).alias("hit"))

    return F.aggregate(matches, start, add, lambda seen: seen["hit"])


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with their own columns."""
    matches, n_words = free_name(docs, "matches"), free_name(docs, "n_words")
    found = with_matches(docs, benchmark, matches=matches, n_words=n_words)
    return found.where(F.size(matches) == 0).drop(matches, n_words)


def _matcher(docs: DataFrame, block: Items, window: int):
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def prepare() -> Compute:
        items = shared.value
        filters = _filters(items)

        def compute(texts: pa.Array) -> list[pa.Array]:
            words = split_words(texts, ALPHANUMERIC)
            place, length, item = find_matches(words, items, filters, window)
            order = np.argsort(place, kind="stable")
            rows: list[list[dict]] = [[] for _ in range(len(texts))]
            first = words.position()
            for p, n, i in zip(place[order].tolist(), length[order].tolist(), item[order].tolist(), strict=True):
                rows[words.row[p]].append({"first": int(first[p]), "length": n, "item_id": items.ids[i]})
            return [pa.StructArray.from_arrays([pa.array(words.counts(), pa.int64()), pa.array(rows, _MATCH)],
                                               names=["n_words", "found"])]

        return compute

    return prepare


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and of which items."""
    found = with_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), ["doc_id"])
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select("doc_id", "n_words", words_hit().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"))
