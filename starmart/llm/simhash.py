"""Near duplicates by fingerprint: documents whose 64-bit SimHashes differ in few bits.

A bit of the fingerprint is the majority vote of the hashes of all word n-grams, so texts
that share most of them get fingerprints that differ little.  Distinct fingerprints are
laid out in tiles, one for each combination of the numbers of set bits in their four quarters.
Fingerprints within the radius have counts that differ by no more than it in total, so
all other pairs of tiles are skipped; the rest are compared with an exclusive or and a
count of bits.  The comparison is exact: no pair within the radius is missed.  Its work grows
with the square of the distinct fingerprints, of which about one pair in a hundred is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import with_text_columns
from starmart.llm.components import connected_components
from starmart.llm.words import NON_BLANK, word_spans
from starmart.operators.reuse import written
from starmart.sources.erp import read_table

WIDTH = 3
RADIUS = 2
SEED = 42

# Fingerprints of one tile that a task keeps in memory; fuller tiles are cut into parts.
TILE_PART = 1 << 14

# Hashes counted, and pairs compared, in one step.
_VOTES = 1 << 16
_PAIRS = 1 << 21

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints(texts: pa.Array, width: int = WIDTH) -> np.ndarray:
    """SimHash of each text as a signed number: a bit is set if more than half of the XXH64 hashes
    of its word n-grams, repeats included, have it.  Words are joined by one space, A-Z count as
    a-z; fewer than ``width`` words are one n-gram, and a text without words has the fingerprint 0."""
    raw, starts, ends, first = word_spans(texts, NON_BLANK)
    lengths = ends - starts
    inside = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
    joined = np.full(len(inside) + len(starts), 32, dtype=np.uint8)
    joined[np.arange(len(inside)) + np.repeat(np.arange(len(starts)), lengths)] = _LOWER[raw[inside]]
    joined, end = joined.tobytes(), np.cumsum(lengths + 1) - 1
    begin = end - lengths

    words = np.diff(first)
    grams = np.where(words > 0, np.maximum(words - width + 1, 1), 0)
    row = np.repeat(np.arange(len(texts)), grams)
    at = first[row] + np.arange(len(row)) - (np.cumsum(grams) - grams)[row]
    last = np.minimum(at + width, first[row + 1]) - 1
    votes = np.zeros((len(texts), 64), dtype=np.int64)
    for k in range(0, len(row), _VOTES):
        part = slice(k, k + _VOTES)
        spans = zip(begin[at[part]].tolist(), end[last[part]].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        own = row[part]
        new = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
        votes[own[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int64)
    return np.packbits(2 * votes > grams[:, None], axis=1, bitorder="little").view("<i8").ravel()


def _tile(fingerprint: str) -> str:
    """SQL for the numbers of set bits of the four quarters, eight bits each."""
    return " + ".join(f"shiftleft(cast(bit_count(shiftrightunsigned({fingerprint}, {16 * i}) & 65535) as bigint), {8 * i})"
                      for i in range(4))


def _nearby(radius: int) -> list[int]:
    """What to add to a tile's number to get every tile within the radius, of two opposite ones the
    positive.  A count that would fall below 0 or rise above 16 gives a number that no tile has."""
    def steps(left: int, places: int) -> Iterator[int]:
        if not places:
            yield 0
            return
        for step in range(-left, left + 1):
            yield from (step + 256 * rest for rest in steps(left - abs(step), places - 1))

    return sorted(d for d in steps(radius, 4) if d >= 0)


def _joined_up(guest: np.ndarray, home: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unite the groups of homes that one guest is near to.  ``label`` is the first home of each
    home's group and is brought up to date.  Returns the first home for each pair's guest, and
    the homes that were the first of a group and no longer are."""
    before = label.copy()
    while True:
        own = label[home]
        lowest = np.minimum.reduceat(own, np.flatnonzero(np.r_[True, guest[1:] != guest[:-1]]))
        shared = np.repeat(lowest, np.diff(np.flatnonzero(np.r_[True, guest[1:] != guest[:-1], True])))
        if (own == shared).all():
            return shared, np.flatnonzero((before == np.arange(len(label))) & (label != before))
        np.minimum.at(label, own, shared)
        while (label[label] != label).any():
            label[:] = label[label]


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that join up all fingerprints within ``radius``, from rows ordered by tile and part,
    those at home first.  At most one link per row and home, however many pairs are close."""
    key, home, label = None, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        tile, part, value = (batch.column(c).to_numpy() for c in ("tile", "part", "fingerprint"))
        at_home = ~batch.column("guest").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.r_[True, (tile[1:] != tile[:-1]) | (part[1:] != part[:-1]), True]) if len(tile) else []
        a, b = [home[:0]], [home[:0]]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if key != (tile[start], part[start]):
                key, home, label = (tile[start], part[start]), home[:0], label[:0]
            home = np.r_[home, value[start:end][at_home[start:end]]]
            label = np.r_[label, np.arange(len(label), len(home))]
            step = max(1, _PAIRS // max(1, len(home)))
            for k in range(start, end, step):
                rows = value[k:min(k + step, end)]
                row, other = (np.bitwise_count((rows[:, None] ^ home).view(np.uint64)) <= radius).nonzero()
                if len(row) == np.count_nonzero(at_home[k:k + len(rows)]):
                    continue  # each home is near to itself alone
                first, moved = _joined_up(row, other, label)
                one = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
                a += [rows[row[one]], home[moved]]
                b += [home[first[one]], home[label[moved]]]
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], names=["a", "b"])


def close_fingerprints(values: DataFrame, radius: int = RADIUS, tile_part: int = TILE_PART) -> DataFrame:
    """Links (a, b) that join up all distinct numbers in the column ``fingerprint`` that differ in at most
    ``radius`` bits; numbers connected by such pairs are connected by the links."""
    tiled = values.selectExpr("fingerprint", f"{_tile('fingerprint')} as own")
    parts = tiled.groupBy(F.col("own").alias("tile")).agg(F.ceil(F.count(F.lit(1)) / tile_part).alias("parts"))
    visits = tiled.select("fingerprint", "own", F.explode(F.array(*map(F.lit, _nearby(radius)))).alias("step"))
    placed = (visits.select("fingerprint", (F.col("own") + F.col("step")).alias("tile"), (F.col("step") > 0).alias("visits"))
              .join(parts, "tile").withColumn("own_part", F.pmod(F.xxhash64("fingerprint"), "parts")))
    # A fingerprint is at home in one part of its tile and meets the homes of the earlier parts as a guest.
    last = F.when(F.col("visits"), F.col("parts") - 1).otherwise(F.col("own_part"))
    placed = (placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), last)))
              .select("tile", "part", (F.col("visits") | (F.col("part") < F.col("own_part"))).alias("guest"), "fingerprint")
              .repartition("tile", "part").sortWithinPartitions("tile", "part", "guest"))
    return placed.mapInArrow(lambda batches: _links(batches, radius), "a long, b long")


def fingerprint_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                       radius: int = RADIUS, tile_part: int = TILE_PART) -> DataFrame:
    """Per row of ``docs``: the id, the ``fingerprint`` as 16 hexadecimal digits and ``component_id``, the
    smallest id that can be reached over fingerprints at most ``radius`` bits apart.

    Null and empty texts have the fingerprint 0 and are linked like any other.  Rows that repeat
    stay, one result row each.  A row without an id links others and takes their smallest id; it
    is null where no row of the group has one.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    hashed = written(with_text_columns(named, "text", "fingerprint long",
                                       lambda: lambda texts: [pa.array(fingerprints(texts, width))], ["doc_id"]), "fingerprints")
    values = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(values, radius, tile_part))
    linked = values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_value = linked.join(smallest, "component").select("fingerprint", "component_id")
    return hashed.join(by_value, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and near-duplicate groups of all documents."""
    return fingerprint_groups(read_table(spark, folder, "documents"))
