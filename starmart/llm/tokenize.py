"""Byte-level BPE through a sentencepiece model built from a rank vocabulary.

A byte-level vocabulary lists byte strings by merge rank.  Merging the
adjacent pair of lowest rank is what sentencepiece's BPE does when a piece
scores the negative of its rank, so the vocabulary is written straight into a
sentencepiece model (no training): every byte becomes one printable character,
text is not normalised, and token ids equal ranks.  Texts are cut into
pre-tokens by a split pattern first and each pre-token is encoded on its own.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from starmart.sources.erp import read_table
from starmart.llm.words import slices

# Letters, numbers and other signs with the blank before them, English
# contractions, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Encoded pre-tokens that a Python worker remembers before it starts afresh, and the most
# characters of one.  Scripts without blanks give pre-tokens of whole sentences, which take much
# memory and hardly ever come again.
REMEMBERED = 150_000
LONGEST_REMEMBERED = 16

# Each byte as one character of the block U+4E00, which no normaliser touches.
_FIRST_CHARACTER = 0x4E00
_BYTE_TO_CHARACTER = {b: _FIRST_CHARACTER + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank per line), in rank order."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranked) != list(range(len(ranked))):
        raise ValueError(f"ranks in {path} are not 0 to {len(ranked) - 1}")
    return [ranked[i] for i in range(len(ranked))]


def _as_characters(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    out.append(n)
    return bytes(out)


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def serialize_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks of ``tokens``.

    Field numbers are those of sentencepiece's public model format: pieces (1)
    with text, score and type, trainer settings (2: model type 3 is BPE, 40 the
    id of the unknown piece) and the normaliser (3: name, no dummy prefix, no
    blank removal, no blank escaping).  The unknown piece, which the format
    requires, comes last and is never produced, since every byte is a token.
    """
    missing = set(range(256)) - {t[0] for t in tokens if len(t) == 1}
    if missing:
        raise ValueError(f"the vocabulary lacks the single bytes {sorted(missing)[:5]}")
    normal, unknown = 1, 2
    pieces = [_field(1, _as_characters(t).encode()) + _field(2, float(-rank)) + _field(3, normal)
              for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens)) \
        + b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class _Encoder:
    """Token ids of texts; pre-tokens met before are remembered."""

    def __init__(self, tokens: list[bytes], pattern: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialize_model(tokens))
        # A pre-token that is itself a token needs no merging.
        self.whole = {t: [i] for i, t in enumerate(tokens)}
        self.split = regex.compile(pattern)
        self.known: dict[str, list[int]] = {}

    def learn(self, pieces: set[str]) -> None:
        merged = []
        for piece in pieces:
            ids = self.whole.get(piece.encode())
            if ids is None:
                merged.append(piece)
            else:
                self.known[piece] = ids
        characters = [_as_characters(p.encode()) for p in merged]
        self.known.update(zip(merged, self.model.encode(characters, num_threads=1), strict=True))

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        pieces = [self.split.findall(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set().union(*pieces).difference(self.known)
        self.learn(new)
        known = self.known.__getitem__
        ids = [list(chain.from_iterable(map(known, own))) for own in pieces]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del self.known[piece]
        return ids


def _with_columns(schema: StructType, *added: StructField) -> StructType:
    names = {f.name for f in added}
    return StructType([f for f in schema.fields if f.name not in names] + list(added))


def encode(docs: DataFrame, tokens: list[bytes], text: str = "text", ids: str = "token_ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with the token ids of ``text`` in the array column ``ids``.

    Null and empty texts get an empty array.  Other columns stay, but for one
    already named ``ids``, which is replaced.  ``tokens`` is a vocabulary in rank
    order (``read_ranks``); its size, not the data's, bounds what is broadcast.
    """
    return _encode(docs, tokens, text, ids, pattern, checked=False)


def _encode(docs: DataFrame, tokens: list[bytes], text: str, ids: str, pattern: str, checked: bool) -> DataFrame:
    """``encode``; if ``checked``, the ids are decoded again in the same pass and must give the text."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    kept = [c for c in docs.columns if c != ids]
    schema = _with_columns(docs.schema, StructField(ids, ArrayType(IntegerType(), False), False))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value, pattern)
        for batch in slices(batches, text, 1 << 20):
            texts = batch.column(text).to_pylist()
            rows = pa.array(encoder.encode(texts), pa.list_(pa.int32()))
            if checked and _decoded(rows, shared.value) != [(t or "").encode() for t in texts]:
                raise ValueError("token ids do not decode to their text")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), rows], names=[*kept, ids])

    return docs.mapInArrow(encoded, schema)


def _decoded(rows: pa.Array, tokens: list[bytes]) -> list[bytes | None]:
    """The bytes that each array of ids stands for."""
    token = tokens.__getitem__
    return [b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist())) if x.is_valid else None for x in rows]


def decode(docs: DataFrame, tokens: list[bytes], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for in the column ``decoded``.
    A null array gives null."""
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    kept = [c for c in docs.columns if c != decoded]
    schema = _with_columns(docs.schema, StructField(decoded, BinaryType(), True))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(_decoded(batch.column(ids), shared.value), pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), rows], names=[*kept, decoded])

    return docs.mapInArrow(joined, schema)


def vocabulary(path: str | None = None) -> list[bytes]:
    """The tokens of the rank file ``path``, by default the multilingual one in TOKENIZER_DIR."""
    return read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def with_token_ids(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and their number ``n_tokens``, checked by decoding
    them again: a text that does not come back whole stops the run."""
    tokens = vocabulary(path)
    encoded = _encode(docs, tokens, "text", "token_ids", SPLIT_PATTERN, checked=True)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def token_digests(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: how many tokens it has, and
    digests of its ids and of the decoded bytes, to compare runs or tokenisers."""
    tokens = vocabulary(path)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    both = decode(encode(docs, tokens).drop("text"), tokens)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))
