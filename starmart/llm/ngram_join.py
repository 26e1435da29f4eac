"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two documents are linked when their sets of distinct word n-grams have a
Jaccard similarity of at least a threshold.  The join is a grouped prefix join:

1. N-grams are put into one global order, rare ones first.  Two similar sets
   must share an n-gram among the first few of each (their prefixes).
   With prefixes made a little longer they must share several, so documents
   that have only chance n-grams in common with others drop out early.
2. Documents with the same prefix and set size form one group, and groups that
   share a prefix n-gram and have compatible sizes are linked.  A shared n-gram
   links its groups in a chain, so work stays linear however many share it.
3. Linked groups are expanded to their member documents, and the members'
   whole sets are compared.  Each text moves once, unless its cluster is so large
   that it is cut into blocks, which are then compared pair by pair.

Identical sets are one member throughout, however many documents hold them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.columns import rows_with_ids
from starmart.llm.components import connected_components
from starmart.llm.words import NON_BLANK, mix, slices, split_words, window_hashes
from starmart.operators.reuse import written
from starmart.sources.erp import read_table

NGRAM = 5
PERCENT = 75

# Prefixes are longer than needed by this percentage of a set.
LONGER = 5

# N-grams with at most so many holders pair them; others link them in a chain.
FEW_HOLDERS = 8

# A key holds a text's number within a slice, the n-gram's rank and its hash.
_HASH_BITS, _RANK_BITS = 48, 8
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)
_KEY_MASK = np.uint64((1 << _HASH_BITS + _RANK_BITS) - 1)
_MOST_ROWS = 1 << (64 - _HASH_BITS - _RANK_BITS)

# Counters of each frequency sketch (words, n-grams) that puts n-grams in order: a
# fixed 8 MB.  Fuller counters only make the order coarser, never the result.
CELLS = 1 << 20
_FAN_IN = 32

# An n-gram this much more frequent than the average counter is linked in parts of about this size.
FREQUENT = 20_000

# Members compared in one task: at most two blocks of about this size.
BLOCK_SETS = 2_000
BLOCK_NGRAMS = 1_000_000


def ngram_sets(texts: pa.Array, width: int = NGRAM, word_rank: np.ndarray | None = None
               ) -> tuple[np.ndarray, np.ndarray]:
    """Text number and key (rank and hash) of each distinct n-gram, ordered by both.  A text of
    fewer words is one n-gram; one without words has none.  At most 256 texts.

    The rank is the mean of its words' ``word_rank``, 0 without it."""
    words = split_words(texts, NON_BLANK)
    ranks = None if word_rank is None else word_rank[_cell(words.hash)].astype(np.uint64)
    counts, parts = words.counts(), []
    for length in range(1, width + 1):
        if length < width:
            at = words.first[:-1][counts == length]
        else:
            at = np.flatnonzero(words.row[:max(0, len(words.row) - width + 1)] == words.row[width - 1:])
        if not len(at):
            continue
        key = window_hashes(words.hash, length)[at] & _HASH_MASK
        if ranks is not None:
            key |= sum(ranks[at + k] for k in range(length)) // np.uint64(length) << np.uint64(_HASH_BITS)
        parts.append(words.row[at].astype(np.uint64) << np.uint64(_HASH_BITS + _RANK_BITS) | key)
    keys = np.concatenate(parts or [np.zeros(0, dtype=np.uint64)])
    keys.sort()
    if len(keys):
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
    return (keys >> np.uint64(_HASH_BITS + _RANK_BITS)).astype(np.int64), keys & _KEY_MASK


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(CELLS - 1)).astype(np.int64)


def _small(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for piece in slices(batches, text):
        for at in range(0, piece.num_rows, _MOST_ROWS):
            yield piece.slice(at, _MOST_ROWS)


def frequencies(docs: DataFrame, text: str, width: int = NGRAM) -> np.ndarray:
    """How often the words (first row) and the n-grams (second) of each hash cell occur, over all documents.

    Each task counts into one array of fixed size; the arrays are added in
    groups, level by level, so no task and not the driver reads more than
    a few dozen of them."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, CELLS), dtype=np.int64)
        for piece in slices(batches, text):
            words = split_words(piece.column(text), NON_BLANK).hash
            total[0] += np.bincount(_cell(words), minlength=CELLS)
            total[1] += np.bincount(_cell(window_hashes(words, width)), minlength=CELLS)
        yield _packed(total)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _packed(sum((_unpacked(one.as_py()) for batch in batches for one in batch.column(0)),
                          np.zeros((2, CELLS), dtype=np.int64)))

    tasks = docs.select(text)
    sketches = tasks.mapInArrow(counted, "counts binary")
    left = tasks.rdd.getNumPartitions()
    while left > _FAN_IN:
        left = -(-left // _FAN_IN)
        sketches = sketches.repartition(left).mapInArrow(added, "counts binary")
    total = np.zeros((2, CELLS), dtype=np.int64)
    for row in sketches.toLocalIterator():
        total += _unpacked(row[0])
    return total


def _level(counts: np.ndarray) -> np.ndarray:
    """Counts in steps of an eighth of an octave."""
    return np.minimum(255, 8 * np.log2(1 + np.maximum(counts, 0))).astype(np.uint8)


def ranks(counts: np.ndarray) -> np.ndarray:
    """The rank of each cell's words, and that of its n-grams where they stand out from the
    chance load of a cell, else 0.  N-grams of common words meet by chance and quoted
    passages meet often, so both come late in the order."""
    mean = counts[1].mean()
    extra = counts[1] - mean - 4 * np.sqrt(mean)
    return np.stack([_level(counts[0]), np.where(extra >= 1, np.minimum(255, _PASSAGE + _level(extra).astype(int)), 0)
                     .astype(np.uint8)])


_PASSAGE = 96  # the rank of an n-gram that occurs once more often than chance explains


def _doublings(ngrams: np.ndarray, frequent: int) -> np.ndarray:
    """How often to halve the holders of each cell's n-grams to have parts below ``frequent``; 0 for
    n-grams that stay whole."""
    extra = np.maximum(ngrams - ngrams.mean(), 1) / frequent
    return np.where(extra >= 1, 1 + np.floor(np.log2(extra)), 0).astype(np.uint8)


def _packed(counts: np.ndarray) -> pa.RecordBatch:
    narrow = counts.astype(np.uint32 if counts.max() < 1 << 32 else np.uint64)
    return pa.RecordBatch.from_arrays([pa.array([bytes([narrow.itemsize]) + zlib.compress(narrow.tobytes(), 1)],
                                                pa.binary())], names=["counts"])


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(memoryview(packed)[1:]), dtype=f"u{packed[0]}").reshape(2, -1).astype(np.int64)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _per_text(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Sum of ``values`` (modulo 2**64) by text; ``row`` is sorted."""
    out = np.zeros(rows, dtype=np.uint64)
    if len(row):
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        out[row[first]] = np.add.reduceat(values, first)
    return out


def _set_ids(row: np.ndarray, grams: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One id per text; equal for equal n-gram sets."""
    return _signed(mix(_per_text(mix((grams & _HASH_MASK) + np.uint64(1)), row, len(size)) + size.astype(np.uint64)))


def grouped_prefixes(docs: DataFrame, doc_id: str, text: str, counts: np.ndarray,
                     width: int = NGRAM, percent: int = PERCENT, frequent: int = FREQUENT) -> DataFrame:
    """Per document: the size and id of its n-gram set, its group, and the prefix
    n-grams that stand for the group (none when an earlier document of the
    task has given them).  Very frequent n-grams stand in ``often``, with the number of
    parts their groups are to be dealt into, which grows with their frequency."""
    shared = docs.sparkSession.sparkContext.broadcast([*ranks(counts), _doublings(counts[1], frequent)])
    schema = ("doc_id long, n_ngrams long, set_id long, group_id long, prefix array<long>, "
              "often array<struct<token:long,parts:long>>")

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (word_rank, passage_rank, doublings), given = shared.value, set()
        for piece in _small(batches, text):
            row, grams = ngram_sets(piece.column(text), width, word_rank)
            rows = piece.num_rows
            size = np.bincount(row, minlength=rows)
            rank = np.maximum(grams >> np.uint64(_HASH_BITS), passage_rank[_cell(grams)])
            order = (row.astype(np.uint64) << np.uint64(_HASH_BITS + _RANK_BITS)
                     | rank << np.uint64(_HASH_BITS) | grams & _HASH_MASK)
            order.sort()
            place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
            # A set of n must share ceil(n * percent / 100) n-grams with a similar one, so
            # it can lack few enough of them to share k in a prefix k - 1 longer than needed.
            first = place < (size - -(-size * percent // 100) + 1 + size * LONGER // 100)[row]
            tokens, owner = order[first] & _KEY_MASK, row[first]
            group = _signed(mix(_per_text(mix(tokens), owner, rows) + size.astype(np.uint64)))
            new = np.array([g not in given and not given.add(g) for g in group.tolist()], dtype=bool)
            tokens, owner = tokens[new[owner]], owner[new[owner]]
            doubled = doublings[_cell(tokens)]
            often = doubled > 0
            spread = pa.StructArray.from_arrays([pa.array(_signed(tokens[often])), pa.array(1 << doubled[often].astype(np.int64))],
                                                names=["token", "parts"])
            yield pa.RecordBatch.from_arrays([
                piece.column(doc_id).cast(pa.int64()), pa.array(size), pa.array(_set_ids(row, grams, size)),
                pa.array(group), _lists(pa.array(_signed(tokens[~often])), owner[~often], rows),
                _lists(spread, owner[often], rows),
            ], names=["doc_id", "n_ngrams", "set_id", "group_id", "prefix", "often"])

    return docs.select(doc_id, text).mapInArrow(prefixes, schema)


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.Array:
    ends = np.r_[0, np.cumsum(np.bincount(owner.astype(np.int64), minlength=rows))]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def linked_groups(prefixes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Pairs of groups of compatible sizes that share enough prefix n-grams.

    Holders of an n-gram that few groups have are paired, and the pairs counted.  For other
    n-grams, groups that hold enough of them are linked in a chain by size instead.  Two similar
    groups share ``k`` n-grams, so they are found as a pair that shares ``k`` less those of
    the second kind, or hold ``k`` of the second kind each.

    A very frequent n-gram has a chain for each of its parts, whose groups are all of compatible
    sizes.  The smallest and largest group of every part form one more chain.  Any group between two
    similar ones in size is compatible with both, so the chains join up what one long chain would."""
    size_class = F.floor(F.log("n_ngrams") / math.log(100 / percent)) if percent < 100 else F.col("n_ngrams")
    entries = (prefixes.select(F.explode("prefix").alias("token"), "n_ngrams", "group_id", F.lit(None).cast("long").alias("whole"))
               .unionAll(prefixes.select(F.explode("often").alias("o"), "n_ngrams", "group_id")
                         .select(F.xxhash64("o.token", size_class, F.pmod("group_id", "o.parts")), "n_ngrams", "group_id", "o.token")))
    holders = Window.partitionBy("token")
    shared = (entries.withColumn("low", F.min("group_id").over(holders)).withColumn("high", F.max("group_id").over(holders))
              .withColumn("many", F.col("whole").isNotNull() | (F.count(F.lit(1)).over(holders) > FEW_HOLDERS))
              .where("whole is not null or low <> high").drop("low", "high").distinct())
    shared = written(shared.withColumn("n_many", F.sum(F.col("many").cast("int")).over(Window.partitionBy("group_id"))),
                     "shared-ngrams")
    by_size = Window.partitionBy("token").orderBy("n_ngrams", "group_id")

    # In order of size, so the first of two is the smaller and sets how many they must share.
    later = F.array(*[F.lead(F.struct("group_id", "n_ngrams", "n_many"), k).over(by_size) for k in range(1, FEW_HOLDERS)])
    pairs = (shared.where("not many").withColumn("later", later)
             .select(F.col("group_id").alias("a"), "n_ngrams", "n_many", F.explode("later").alias("b"))
             .where((F.col("b.group_id") != F.col("a")) & (F.col("n_ngrams") * 100 >= F.col("b.n_ngrams") * percent))
             .groupBy("a", F.col("b.group_id").alias("b"))
             .agg(F.count(F.lit(1)).alias("n"), F.max(F.least("n_many", "b.n_many")).alias("n_many"),
                  F.max("n_ngrams").alias("n_ngrams"))
             .where(F.col("n") + F.col("n_many") > F.floor(F.col("n_ngrams") * LONGER / 100)))

    needed = F.floor(F.ceil(F.col("n_ngrams") * percent / 100) * LONGER / 100)
    holding = shared.where(F.col("many") & (F.col("n_many") > needed)).select("token", "whole", "n_ngrams", "group_id")
    group = F.struct("n_ngrams", "group_id")
    ends = (holding.where("whole is not null").groupBy("whole", "token").agg(F.array(F.min(group), F.max(group)).alias("ends"))
            .select(F.col("whole").alias("token"), F.explode("ends").alias("end")).select("token", "end.*"))
    chained = holding.drop("whole").unionByName(ends).select(
        "n_ngrams", F.col("group_id").alias("b"), F.lag("group_id").over(by_size).alias("a"),
        F.lag("n_ngrams").over(by_size).alias("n_before"))
    chained = chained.where((F.col("a") != F.col("b")) & (F.col("n_before") * 100 >= F.col("n_ngrams") * percent))
    return pairs.select("a", "b").unionAll(chained.select("a", "b")).distinct()


def similar_pairs(sets: Sequence[np.ndarray], side: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that join up all sets connected by similar pairs, at most one per
    set.  With two sides only pairs across them are compared."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, which = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(which, kind="stable")]
    count = np.bincount(which, minlength=len(values))
    start = np.cumsum(count) - count
    ends = np.cumsum(sizes)
    label, links, across = np.arange(n), [], len(np.unique(side)) > 1
    for i in range(n):
        own = which[ends[i] - sizes[i]:ends[i]]
        own = own[count[own] > 1]
        if not len(own):
            continue
        times = count[own]
        at = np.repeat(start[own] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        common = np.bincount(holders[at], minlength=n)
        similar = common * 100 >= (sizes + sizes[i] - common) * percent
        similar[i] = False
        if across:
            similar &= side != side[i]
        for j in np.flatnonzero(similar):
            if label[j] != label[i]:
                links.append((i, int(j)))
                label[label == label[j]] = label[i]
    return links


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list[tuple[int, int, np.ndarray]]]:
    """Node, block and n-gram set of the rows of each run with the same (cluster, low, high)."""
    key, rows = None, []
    for piece in _small(batches, "text"):
        row, grams = ngram_sets(piece.column("text"), width)
        size = np.bincount(row, minlength=piece.num_rows)
        same = _set_ids(row, grams, size) == piece.column("set_id").to_numpy()
        columns = [piece.column(c).to_pylist() for c in ("cluster", "low", "high", "node", "block")]
        for cluster, low, high, node, block, own, usable in zip(
                *columns, np.split(grams, np.cumsum(size)[:-1]), same, strict=True):
            if key != (cluster, low, high):
                if len(rows) > 1:
                    yield rows
                key, rows = (cluster, low, high), []
            if usable:
                rows.append((node, block, own))
    if len(rows) > 1:
        yield rows


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = NGRAM,
                    percent: int = PERCENT, frequent: int = FREQUENT, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (distinct n-grams) and
    ``component_id``, the smallest id reachable over links.

    Documents without words are linked with nothing.  Rows that repeat stay, one
    result row each; a row without an id takes the component of equal texts, or
    null.  Other columns of ``docs`` are not read.
    """
    counts = frequencies(docs, text, width)
    prefixes = written(grouped_prefixes(docs, doc_id, text, counts, width, percent, frequent), "prefixes")
    clusters = connected_components(linked_groups(prefixes, percent))
    members = (prefixes.where("n_ngrams > 0")
               .groupBy("set_id").agg(F.min("doc_id").alias("node"), F.min("group_id").alias("group_id"),
                                      F.min("n_ngrams").alias("n_ngrams")))
    placed = members.join(clusters.withColumnRenamed("node", "group_id"), "group_id", "left") \
        .withColumn("cluster", F.coalesce("component", "group_id"))
    sized = (placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_ngrams").alias("ngrams"))
             .where("sets > 1")
             .select("cluster", F.greatest(F.ceil(F.col("sets") / block_sets),
                                           F.ceil(F.col("ngrams") / BLOCK_NGRAMS)).alias("blocks")))
    candidates = written(placed.join(sized, "cluster").where("node is not null")
                         .select("node", "set_id", "cluster", "blocks"), "candidates")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches, width):
            nodes, blocks, sets = zip(*rows, strict=True)
            pairs = similar_pairs(sets, np.array(blocks), percent)
            yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i, _ in pairs], pa.int64()),
                                              pa.array([nodes[j] for _, j in pairs], pa.int64())], names=["a", "b"])

    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).alias("text"))
    # Every pair of blocks of a cluster meets in one task.  Texts take less room than their sets.
    # The candidates grow with the documents, so they are never broadcast.
    pairs = (texts.join(candidates.hint("merge"), "node").withColumn("block", F.pmod("set_id", "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "node", "block", "set_id", "text")
             .repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high"))
    links = pairs.mapInArrow(compared, "a long, b long")
    found = connected_components(links)
    by_set = (members.join(found, "node", "left")
              .select("set_id", F.coalesce("component", "node").alias("component_id")))
    return (prefixes.join(by_set, "set_id", "left")
            .select("doc_id", F.col("n_ngrams").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without the near duplicates of one with a smaller id.  Of rows that repeat an id
    and its text one stays; different texts with one id are judged together."""
    kept = written(near_duplicates(docs).where("component_id <=> doc_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")), "kept-ids")

    once, repeated = rows_with_ids(docs, kept.where("rows = 1")), kept.where("rows > 1")
    # Ids are mostly unique: the texts are dealt out by id and text only where one repeats.
    return once if repeated.isEmpty() else once.unionAll(rows_with_ids(docs, repeated).dropDuplicates(["doc_id", "text"]))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate clusters of all documents, to keep one of each."""
    return near_duplicates(read_table(spark, folder, "documents"))
