"""Repeated passages across documents, found by content-defined chunking.

A gear hash rolls over the bytes of a text: each step shifts it by one bit and adds the code
of the next byte, so it depends on the last 32 bytes only.  A chunk ends where the hash is
the lowest within a window.  A passage is therefore cut alike wherever it stands and
whatever was inserted before it.  Chunks are compared over all documents by digest, and
each stays only in the first document that has it.  The bytes beside a repeat are then compared with those
at its first place, so that the passage goes as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.words import slices, text_bytes
from starmart.operators.reuse import written
from starmart.sources.erp import read_table

REACH = 32           # bytes that the rolling hash depends on
LEAST_REPEAT = 250   # bytes of a passage that is always found, about 50 words

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def _window(least: int) -> int:
    """Bytes within which a chunk ends.  A passage of ``least`` bytes has three such windows, so the
    whole chunks in it take one window at least."""
    return (least - REACH + 1) // 3


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[:len(values) - (width - reach)], values[width - reach:])


def cut_texts(texts: pa.Array, least: int = LEAST_REPEAT) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, where each text starts in them, where each chunk starts (and the last ends), and the text
    each chunk belongs to.  The hash is built for all places at once by doubling its reach."""
    width = _window(least)
    bounds, raw = text_bytes(texts)
    if len(raw) >= REACH + width:
        h = _GEAR[raw]
        for reach in (1, 2, 4, 8, 16):
            h[reach:] += h[:-reach] << np.uint32(reach)
        h |= np.uint32(1)  # zero marks windows that reach beyond their text
        inside = np.zeros(len(raw) + 1, dtype=np.int32)
        long = np.diff(bounds) >= REACH + width - 1
        np.add.at(inside, bounds[:-1][long] + REACH - 1, 1)
        np.add.at(inside, bounds[1:][long] - width + 1, -1)
        lowest = _sliding(np.minimum, h, width)
        lowest[np.cumsum(inside)[:len(lowest)] == 0] = 0
        at = np.flatnonzero(_sliding(np.maximum, np.pad(lowest, width - 1), width) == h)
        if len(at):
            # A stretch that repeats itself has its lowest hash over and over: blocks of a window will do, counted from its start.
            text = np.searchsorted(bounds, at, side="right")
            new = np.r_[True, (h[at[1:]] != h[at[:-1]]) | (text[1:] != text[:-1])]
            since = at - at[new][np.cumsum(new) - 1]
            at = at[new | (since // width > np.r_[0, since[:-1]] // width)]
        edges = np.union1d(at + 1, bounds)
    else:
        edges = np.unique(bounds)
    return raw.tobytes(), bounds, edges, np.searchsorted(bounds, edges[:-1], side="right") - 1


def _digests(raw: bytes, edges: np.ndarray) -> np.ndarray:
    places = edges.tolist()
    return np.array([xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in pairwise(places)], dtype=np.uint64).view(np.int64)


def chunks(docs: DataFrame, doc_id: str = "doc_id", least: int = LEAST_REPEAT) -> DataFrame:
    """``holder`` (the id), ``version`` (a hash of the text), ``first``, ``past`` (bytes) and ``digest`` of every chunk."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 1 << 20):
            raw, bounds, edges, text = cut_texts(piece.column("text"), least)
            taken = piece.select(["holder", "version"]).take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(edges[:-1] - bounds[text], pa.int32()), pa.array(edges[1:] - bounds[text], pa.int32()),
                 pa.array(_digests(raw, edges))], names=["holder", "version", "first", "past", "digest"])

    return _texts(docs, doc_id).where("holder is not null").mapInArrow(
        cut, f"holder {_kind(docs, doc_id)}, version int, first int, past int, digest long")


def _kind(docs: DataFrame, column: str) -> str:
    return docs.schema[column].dataType.simpleString()


def _texts(docs: DataFrame, doc_id: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("holder"), "text", F.hash("text").alias("version"))


def _beside_texts(docs: DataFrame, doc_id: str, lists: DataFrame) -> DataFrame:
    """Every text with the row of ``lists`` for its id.  All uses join alike and read the same
    columns, so that Spark deals out the texts once."""
    return _texts(docs, doc_id).join(lists.withColumnRenamed("holder", "__id").hint("merge"), F.col("holder") == F.col("__id"),
                                     "left").drop("__id")


class Chunk(NamedTuple):
    """A chunk that occurs more than once, and the first document that has it."""
    first: int
    past: int
    digest: int
    origin: object


def _runs(parts: Sequence[Chunk], width: int) -> list[list[Chunk]]:
    """Neighbouring chunks that together take ``width`` bytes or more."""
    runs: list[list[Chunk]] = []
    for part in parts:
        if runs and runs[-1][-1].past == part.first:
            runs[-1].append(part)
        else:
            runs.append([part])
    return [run for run in runs if run[-1].past - run[0].first >= width]


def repeats(parts: Sequence[Chunk], holder: object, width: int) -> list[dict]:
    """What a text repeats, from its chunks that occur more than once, in order.  Each repeat has its ``first`` and
    ``past`` byte, and near either end the longest chunk, whose surroundings tell how far it really goes."""
    seen: set[int] = set()
    later, before = [], None
    for part in parts:
        # A second time in the same text is a repeat too, but for a stretch that goes on repeating itself.
        if part.origin != holder or part.digest in seen and part.digest != before:
            later.append(part)
        before = part.digest
        seen.add(before)
    found = []
    for run in _runs(later, width):
        first, past = run[0].first, run[-1].past
        head = max((p for p in run if p.first < first + width), key=lambda p: p.past - p.first)
        tail = max((p for p in run if p.past > past - width), key=lambda p: p.past - p.first)
        found.append({"first": first, "past": past, "head": head._asdict(), "tail": tail._asdict()})
    return found


_PART = "struct<first:int,past:int,digest:long,origin:{kind}>"


def _repeats(docs: DataFrame, doc_id: str, least: int) -> DataFrame:
    """``holder``, ``version`` and ``repeats`` of every text with a passage that occurs more than once; none
    are listed for the text that has it first."""
    cut, width = chunks(docs, doc_id, least), _window(least)
    # Counted before the shuffle, so a passage that most documents hold is no burden.
    common = (cut.groupBy("digest").agg(F.min("holder").alias("origin"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "origin"))
    parts = (cut.join(common.hint("merge"), "digest").groupBy("holder", "version")
             .agg(F.collect_set(F.struct("first", "past", "digest", "origin")).alias("parts")))
    part = _PART.format(kind=_kind(docs, doc_id))
    schema = StructType.fromDDL(f"holder {_kind(docs, doc_id)}, version int, "
                                f"repeats array<struct<first:int,past:int,head:{part},tail:{part}>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, rows = batch.column("parts"), []
            flat = list(map(Chunk, *(column.to_pylist() for column in lists.flatten().flatten())))
            past = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)).tolist()
            for holder, version, a, b in zip(*(batch.column(c).to_pylist() for c in ("holder", "version")), [0, *past], past):
                parts = sorted(flat[a:b], key=lambda part: part.first)
                if _runs(parts, width):
                    rows.append({"holder": holder, "version": version, "repeats": repeats(parts, holder, width)})
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(schema))

    return parts.mapInArrow(run, schema)


def _with_lists(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(batch.column(column).is_valid())


def _surroundings(docs: DataFrame, doc_id: str, found: DataFrame, least: int) -> DataFrame:
    """``digest`` of the chunks near the ends of repeats, with their bytes where
    they stand first and those ``before`` and ``after`` them."""
    reach = REACH + 2 * _window(least)
    wanted = (found.select(F.explode("repeats").alias("r")).select(F.explode(F.array("r.head", "r.tail")).alias("part"))
              .select(F.col("part.origin").alias("holder"), "part.digest").groupBy("holder").agg(F.collect_set("digest").alias("wanted")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(_with_lists(batches, "wanted"), "text", 1 << 20):
            raw, bounds, edges, text = cut_texts(piece.column("text"), least)
            left, rows = [set(digests) for digests in piece.column("wanted").to_pylist()], []
            for a, b, row, digest in zip(edges[:-1].tolist(), edges[1:].tolist(), text.tolist(), _digests(raw, edges).tolist(), strict=True):
                if digest in left[row]:
                    left[row].remove(digest)
                    start, end = bounds[row], bounds[row + 1]
                    rows.append({"digest": digest, "before": raw[max(start, a - reach):b], "after": raw[a:min(end, b + reach)]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("digest", pa.int64()), ("before", pa.binary()), ("after", pa.binary())]))

    return _beside_texts(docs, doc_id, wanted).select("text", "version", "wanted").mapInArrow(
        look_up, "digest long, before binary, after binary")


def _in_common(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two texts share."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differing.bit_length() + 7) // 8


def extended(raw: bytes, found: Sequence[dict], beside: Sequence[dict]) -> list[tuple[int, int]]:
    """First and past byte of each repeat, as far as it agrees with the first place of the chunks near its ends.
    These are compared byte by byte themselves, so texts whose digests agree by chance stay."""
    places: dict[int, list[dict]] = {}
    for place in beside:
        places.setdefault(place["digest"], []).append(place)
    spans = []
    for repeat in found:
        head, tail = repeat["head"], repeat["tail"]
        before = max((_in_common(raw[max(0, head["past"] - len(p["before"])):head["past"]][::-1], p["before"][::-1])
                      for p in places.get(head["digest"], ())), default=0)
        after = max((_in_common(raw[tail["first"]:tail["first"] + len(p["after"])], p["after"])
                     for p in places.get(tail["digest"], ())), default=0)
        if before >= head["past"] - head["first"] and after >= tail["past"] - tail["first"]:
            spans.append((min(repeat["first"], head["past"] - before), max(repeat["past"], tail["first"] + after)))
    return spans


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", least: int = LEAST_REPEAT) -> DataFrame:
    """Every row's id and ``text`` without the passages that stand elsewhere first, with
    ``repeated_bytes`` cut out of it and ``shared``, whether any of its passages occurs more than once.

    Every passage of ``least`` bytes that occurs again is found, also where earlier documents have
    only parts of it each.  Shorter ones count where the chunks in them take a third of that length; common phrases stay.
    Cuts never split a character.

    A null text stays null.  Null and empty texts have no passages; texts of rows without an id are
    returned as they are, as they have no order among the others.  Different texts of one id
    are not compared with each other, and rows that repeat an id and its text are cut alike."""
    found = written(_repeats(docs, doc_id, least), "repeated-passages")
    ends = (found.select("holder", "version", F.explode("repeats").alias("r"))
            .select("holder", "version", F.explode(F.array("r.head.digest", "r.tail.digest")).alias("digest")).distinct())
    beside = (ends.join(_surroundings(docs, doc_id, found, least), "digest").groupBy("holder", "version")
              .agg(F.collect_list(F.struct("digest", "before", "after")).alias("beside")))
    # Texts of one id are told apart by their hash.
    lists = (found.join(beside, ["holder", "version"], "left").groupBy("holder")
             .agg(F.collect_list(F.struct(F.col("version").alias("of"), "repeats", "beside")).alias("found")))

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, shared = [], [], []
            for text, version, of_id in zip(*(batch.column(c) for c in ("text", "version", "found")), strict=True):
                text, gone = text.as_py(), 0
                own = next((f for f in of_id.as_py() or () if f["of"] == version.as_py()), None)
                if own and own["repeats"]:
                    raw = text.encode()
                    left = _without(raw, extended(raw, own["repeats"], own["beside"] or ()))
                    text, gone = left.decode(), len(raw) - len(left)
                texts.append(text)
                removed.append(gone)
                shared.append(own is not None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("holder"), pa.array(texts, pa.string()), pa.array(removed, pa.int64()), pa.array(shared, pa.bool_())],
                names=[doc_id, "text", "repeated_bytes", "shared"])

    return _beside_texts(docs, doc_id, lists).select("holder", "text", "version", "found").mapInArrow(
        shortened, f"{doc_id} {_kind(docs, doc_id)}, text string, repeated_bytes long, shared boolean")


def _without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without ``spans``, whose ends move on to the next start of a character."""
    kept, done = [], 0
    for first, past in sorted(spans):
        while first < past and text[first] & 0xC0 == 0x80:
            first += 1
        while past < len(text) and text[past] & 0xC0 == 0x80:
            past += 1
        kept.append(text[done:first])
        done = max(done, past)
    return b"".join([*kept, text[done:]])


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each repeated passage left only where it stands first."""
    return without_repeats(read_table(spark, folder, "documents"))
