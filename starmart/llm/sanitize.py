"""Personal data in documents, and the words that give it away.

E-mail and IP addresses, payment cards and phone numbers are found by their
form.  Each distinct value is a protected entity.  A word that stands near an
entity in several documents and seldom anywhere else tells a reader who or what
was meant even after the value itself is removed.  How much it tells is measured on
the whole corpus: the mutual information of word and entity as a share of the
entity's own information.  Words above one threshold are made general, above a
higher one removed.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import with_text_columns
from starmart.llm.words import ALPHANUMERIC, phrase_hashes, slices, split_words
from starmart.operators.reuse import written
from starmart.sources.erp import read_table

KINDS = ("email", "ip", "card", "phone", "word")

# Only texts with a digit or an @ can hold any of the four kinds.
_CANDIDATE = "[0-9@]"
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its first digit fails from all others too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

NEAR = 5              # words on each side of an entity
LEAST_DOCUMENTS = 2   # in which word and entity stand together
GENERALISE = 0.7      # share of the entity's information a word may reveal
REMOVE = 0.9

# Bits of the filter for revealing words: 8 MB at any size of the corpus.  A fuller filter lets more
# words through to the join that decides.
FILTER_BITS = 1 << 26

# Word counts that a task holds before it passes them on.
_HELD_COUNTS = 1_000_000

_FOUND = ("array<struct<kind:string,start:int,end:int,entity:long>>",
          pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                              ("entity", pa.int64())])))
_NEARBY = ("array<struct<entity:long,term:long>>", pa.list_(pa.struct([("entity", pa.int64()), ("term", pa.int64())])))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, searched from each @ outwards: long texts stay linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data, by kind, then start, in characters."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _at_most_255(part: str) -> bool:
    digits = part.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def _words_outside(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int, int]]:
    """Every word that is no part of personal data: word hash, start, end."""
    hashes = phrase_hashes(text, ALPHANUMERIC).view(np.int64)
    spans = np.array([m.span() for m in _WORD.finditer(text)], dtype=np.int64).reshape(-1, 2)
    covered = np.zeros(len(text) + 1, dtype=np.int64)
    for _, start, end in found:
        covered[start:end] = 1
    before = np.r_[0, np.cumsum(covered)]
    free = before[spans[:, 0]] == before[spans[:, 1]]
    return list(zip(hashes[free].tolist(), *spans[free].T.tolist(), strict=True))


def _nearby(text: str, found: list[tuple[str, int, int]], entities: list[int],
            words: list[tuple[int, int, int]]) -> set[tuple[int, int]]:
    """Words within five words of each entity: entity, word hash."""
    all_words = [m.span() for m in _WORD.finditer(text)]
    starts, ends = [a for a, _ in all_words], [b for _, b in all_words]
    terms = {start: term for term, start, _ in words}
    out = set()
    for (_, start, end), entity in zip(found, entities, strict=True):
        before, after = bisect_right(ends, start), bisect_left(starts, end)
        near = starts[max(0, before - NEAR):before] + starts[after:after + NEAR]
        out |= {(entity, terms[a]) for a in near if a in terms}
    return out


def with_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``found`` (kind, start, end, entity) and the words ``nearby`` (entity, term).
    Null and empty texts have none of them."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        nearby: list[list[dict]] = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _CANDIDATE), False)):
            text = texts[int(row)].as_py()
            spans = personal_data(text)
            if not spans:
                continue
            entities = [xxhash.xxh3_64_intdigest(f"{kind}:{text[a:b].translate(_LOWER)}") - (1 << 63)
                        for kind, a, b in spans]
            found[row] = [{"kind": k, "start": a, "end": b, "entity": e}
                          for (k, a, b), e in zip(spans, entities, strict=True)]
            words = _words_outside(text, spans)
            nearby[row] = [{"entity": e, "term": t} for e, t in _nearby(text, spans, entities, words)]
        return [pa.array(found, _FOUND[1]), pa.array(nearby, _NEARBY[1])]

    return with_text_columns(docs, "text", f"found {_FOUND[0]}, nearby {_NEARBY[0]}", lambda: compute, keep, 1 << 20)


def term_frequencies(docs: DataFrame) -> DataFrame:
    """In how many documents each word occurs, over all documents: ``term``, ``documents``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        waiting: list[np.ndarray] = []

        def merge() -> None:
            nonlocal terms, counts
            both = np.concatenate([terms, *waiting])
            weight = np.r_[counts, np.ones(len(both) - len(terms), dtype=np.int64)]
            order = np.argsort(both)
            both, weight = both[order], weight[order]
            first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]]) if len(both) else np.zeros(0, dtype=np.int64)
            terms, counts = both[first], np.add.reduceat(weight, first) if len(first) else weight
            waiting.clear()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], names=["term", "n"])

        for piece in slices(batches, "text"):
            words = split_words(piece.column("text"), ALPHANUMERIC)
            # One row per word and document: sort by hash within each text.
            order = np.lexsort((words.hash, words.row))
            row, value = words.row[order], words.hash[order]
            new = np.r_[True, (row[1:] != row[:-1]) | (value[1:] != value[:-1])] if len(row) else np.zeros(0, bool)
            waiting.append(value[new])
            if sum(map(len, waiting)) >= _HELD_COUNTS:
                merge()
                if len(terms) >= _HELD_COUNTS:
                    yield rows()
                    terms, counts = terms[:0], counts[:0]
        merge()
        yield rows()

    return (docs.select("text").mapInArrow(counted, "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("documents")))


def revealing_terms(found: DataFrame, frequencies: DataFrame, documents: int) -> DataFrame:
    """``entity``, ``term`` and ``revealed``: the pointwise mutual information of the two as a
    share of the entity's information, for pairs that meet in two documents or more."""
    entities = (found.select("row", F.explode(F.array_distinct("found.entity")).alias("entity"))
                .groupBy("entity").agg(F.count(F.lit(1)).alias("with_entity")).where(F.col("with_entity") > 1))
    pairs = (found.select("row", F.explode("nearby").alias("near"))
             .select("row", "near.entity", "near.term").distinct()
             .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("together"))
             .where(F.col("together") >= LEAST_DOCUMENTS))
    everything = F.lit(float(max(documents, 2)))
    information = F.log2(everything / F.col("with_entity"))
    mutual = F.log2(F.col("together") * everything / (F.col("with_entity") * F.col("documents")))
    return (pairs.join(entities, "entity").join(frequencies, "term")
            .select("entity", "term", F.when(information > 0, mutual / information).otherwise(0.0).alias("revealed")))


def _term_filter(terms: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bit of every ``term`` is set."""
    value = F.pmod("term", F.lit(FILTER_BITS)) + 1
    parts = terms.groupBy(F.bitmap_bucket_number(value).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, some in parts.toLocalIterator():
        bits[(part - 1) * len(some):part * len(some)] = np.frombuffer(some, dtype=np.uint8)
    return bits


def _places(found: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the words of ``terms`` stand in texts with personal data: ``row``, ``term``, ``start``, ``end``.
    A few other words are among them."""
    shared = found.sparkSession.sparkContext.broadcast(_term_filter(terms))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for piece in slices(batches, "text", 1 << 20):
            out = [np.zeros((0, 4), dtype=np.int64)]
            for row, text, spans in zip(*(piece.column(c).to_pylist() for c in ("row", "text", "found")), strict=True):
                words = np.array(_words_outside(text, [(s["kind"], s["start"], s["end"]) for s in spans]),
                                 dtype=np.int64).reshape(-1, 3)
                cell = words[:, 0] & (FILTER_BITS - 1)
                words = words[(bits[cell >> 3] >> (cell & 7).astype(np.uint8) & 1) == 1]
                out.append(np.column_stack([np.full(len(words), row), words]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out).T], names=["row", "term", "start", "end"])

    return (found.where(F.size("found") > 0).select("row", "text", "found")
            .mapInArrow(searched, "row long, term long, start long, end long")
            .select("row", "term", F.col("start").cast("int"), F.col("end").cast("int")))


def disclosures(docs: DataFrame) -> DataFrame:
    """``docs`` with ``found`` as in ``with_personal_data`` and ``words``, all words that reveal an
    entity of the same text, wherever they stand in it (start, end, action ``generalise`` or
    ``remove``).  Columns of these names are replaced; rows that repeat stay."""
    others = [c for c in docs.columns if c != "text"]
    packed = docs.select(F.struct(*others).alias("others"), "text")
    found = written(with_personal_data(packed).withColumn("row", F.monotonically_increasing_id()), "personal-data")
    terms = written(revealing_terms(found, term_frequencies(docs), found.count()).where(F.col("revealed") >= GENERALISE),
                    "revealing-words")
    entities = found.select("row", F.explode(F.array_distinct("found.entity")).alias("entity"))
    # A word reveals few entities, as it must be rare elsewhere: joining by word first stays small.
    words = (_places(found, terms).join(terms, "term").join(entities, ["row", "entity"])
             .groupBy("row", "start", "end").agg(F.max("revealed").alias("revealed"))
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                 "start", "end", F.when(F.col("revealed") >= REMOVE, "remove").otherwise("generalise").alias("action"))))
                 .alias("words")))
    nothing = F.array().cast("array<struct<start:int,end:int,action:string>>")
    # Texts without personal data stay where they are.
    revealing = found.where(F.size("found") > 0).join(words, "row", "left").withColumn("words", F.coalesce("words", nothing))
    judged = revealing.unionByName(found.where(F.size("found") == 0).withColumn("words", nothing))
    return judged.select(*("text" if c == "text" else F.col("others")[c].alias(c) for c in docs.columns
                           if c not in ("found", "words")), "found", "words")


def sanitized(text: str, found: list, words: list) -> str:
    """``text`` with personal data and removed words replaced by their kind in brackets, and
    words to be made general by their first letter and a dash.  Of overlapping spans the first counts."""
    cuts = [(s["start"], s["end"], f"[{s['kind']}]") for s in found]
    cuts += [(w["start"], w["end"], "[word]" if w["action"] == "remove" else f"{text[w['start']]}-") for w in words]
    out, done = [], 0
    for start, end, instead in sorted(cuts):
        if start >= done:
            out += [text[done:start], instead]
            done = end
    return "".join([*out, text[done:]])


def sanitized_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and the words that reveal it taken out of ``text``, and ``found`` and
    ``words`` as in ``disclosures``, whose places are those in the text before.  A null text stays null."""
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", 1 << 20):
            texts = piece.column("text")
            touched = pc.greater(pc.list_value_length(piece.column("found")), 0)
            rows = piece.filter(touched)
            clean = [sanitized(*row) for row in zip(*(rows.column(c).to_pylist() for c in ("text", "found", "words")), strict=True)]
            texts = pc.replace_with_mask(texts, touched, pa.array(clean, texts.type))
            yield piece.set_column(piece.schema.get_field_index("text"), "text", texts)

    judged = disclosures(docs)
    return judged.mapInArrow(cleaned, judged.schema)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """What sanitising finds in every document: counts of personal data by kind, all spans with
    revealing words last, and the digest of the text that is left."""
    def joined(spans: F.Column, kind: F.Column | None = None) -> F.Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"] if kind is None else kind, s["start"], s["end"]))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = joined(F.col("found"))
    return sanitized_documents(read_table(spark, folder, "documents")).select(
        "doc_id", *(count(kind) for kind in KINDS[:-1]), F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", F.concat(base, joined(F.col("words"), F.lit("word")))).alias("spans"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("sanitized_sha256"))
