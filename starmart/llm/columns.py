"""Adding columns worked out in Python to a table, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.llm.words import slices

# From the texts of a piece of the table to one array per added column.
Compute = Callable[[pa.Array], Sequence[pa.Array]]


def with_text_columns(docs: DataFrame, text: str, added: str, prepare: Callable[[], Compute],
                      keep: Sequence[str] | None = None, piece_bytes: int = 1 << 18) -> DataFrame:
    """``docs`` with the columns of the schema ``added``.

    ``prepare`` runs once per task and returns the function that turns texts into
    columns; it sees about ``piece_bytes`` of text at a time.  ``keep`` names
    the columns to carry along (default: all); a column that has the name of an
    added one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for piece in slices(batches, text, piece_bytes):
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c) for c in kept), *compute(piece.column(text))], names=[*kept, *new.names])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, null included.  Joined alike at every size."""
    return docs.join(ids.hint("merge"), docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")


def one_row_each(docs: DataFrame, picked: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """One row of ``docs`` for each distinct row of ``picked``, whose columns ``keys`` gives in terms of
    ``docs``.  Null matches null.  The rows are dealt out by key once, to be joined and thinned."""
    name = free_name(docs, "row_key")

    def joined(columns: Sequence[Column]) -> Column:
        return F.concat_ws(":", *[F.coalesce(c.cast("string"), F.lit("none")) for c in columns]).alias(name)

    rows = docs.select("*", joined(list(keys.values())))
    wanted = picked.select(joined([F.col(c) for c in keys]))
    return rows.join(wanted.hint("merge"), name, "left_semi").dropDuplicates([name]).select(*docs.columns)
