"""Exact deduplication of texts, blind to the case of A-Z.

Texts are grouped by a 128-bit hash of their normalised bytes.  Only texts whose
hash occurs more than once are then grouped and matched by the bytes
themselves, so two different texts never count as copies.
"""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import Compute, one_row_each, rows_with_ids, with_text_columns
from starmart.llm.words import text_bytes
from starmart.operators.reuse import written
from starmart.sources.erp import read_table

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _normalised(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    bounds, raw = text_bytes(texts)
    lower = _LOWER[raw].tobytes()
    return bounds, [lower[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def _with_hashes(docs: DataFrame, doc_id: str) -> DataFrame:
    def compute(texts: pa.Array) -> list[pa.Array]:
        _, normal = _normalised(texts)
        return [pa.array([xxhash.xxh3_128_digest(t) for t in normal], pa.binary()),
                pa.array([hashlib.sha256(t).hexdigest() for t in normal], pa.string())]

    return with_text_columns(docs, "text", "digest binary, text_sha256 string", lambda: compute, [doc_id], 1 << 21)


def _with_bytes(docs: DataFrame, doc_id: str) -> DataFrame:
    def compute(texts: pa.Array) -> list[pa.Array]:
        _, normal = _normalised(texts)
        return [pa.array([xxhash.xxh3_128_digest(t) for t in normal], pa.binary()), pa.array(normal, pa.binary())]

    return with_text_columns(docs, "text", "digest binary, bytes binary", lambda: compute, [doc_id], 1 << 21)


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """Per row of ``docs``: the id, ``keep_id`` (the ``smallest`` or ``largest`` id among
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Null counts as the empty text.  A row without an id is kept only where no
    equal text has one.  Rows that repeat an id and its text are counted each,
    and share one decision.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep](doc_id).alias("keep_id")
    hashed = written(_with_hashes(docs, doc_id), "text-hashes")
    groups = hashed.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), chosen)
    single = (hashed.join(groups.where("group_size = 1"), "digest")
              .select(doc_id, "text_sha256", "keep_id", "group_size"))
    repeated = groups.where("group_size > 1").select("digest")
    copies = _with_bytes(docs, doc_id).join(repeated, "digest", "left_semi")
    exact = copies.groupBy("digest", "bytes").agg(F.count(F.lit(1)).alias("group_size"), chosen)
    matched = (copies.join(exact, ["digest", "bytes"])
               .select(doc_id, F.sha2("bytes", 256).alias("text_sha256"), "keep_id", "group_size"))
    return single.unionAll(matched).select(
        doc_id, "keep_id", "group_size", F.col(doc_id).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """One row for each distinct text, that of the latest document, with its own columns.  Of rows
    that repeat an id and its text one stays."""
    groups = written(copy_groups(docs, keep="largest").select("doc_id", "text_sha256", "kept"), "copy-groups")
    ids = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if("kept").alias("rows_kept"))
    once, repeated = rows_with_ids(docs, ids.where("rows = 1 and rows_kept = 1")), ids.where("rows > 1 and rows_kept > 0")
    if repeated.isEmpty():
        return once
    # An id on several rows doesn't tell which of them stays: these are picked by their texts too.
    letters = string.ascii_uppercase, string.ascii_lowercase
    text_sha256 = F.sha2(F.translate(F.coalesce("text", F.lit("")), *letters), 256)
    return once.unionAll(one_row_each(rows_with_ids(docs, repeated), groups.where("kept"),
                                      {"doc_id": F.col("doc_id"), "text_sha256": text_sha256}))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal documents; the one with the largest id, the latest, stays."""
    return copy_groups(read_table(spark, folder, "documents"), keep="largest")
