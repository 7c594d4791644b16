"""Helpers shared by the text operators: table readers and row-wise Arrow maps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.session import checkpoint_dir

ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(),
    "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
BATCH_ROWS = 2_000
BATCH_BYTES = 16 << 20


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table in a data folder."""
    frame = spark.read.parquet(f"{folder}/{table}.parquet")
    return frame.select(*columns) if columns else frame


def row_iterator(batches: Iterable[pa.RecordBatch], step: int = 200) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, turned into Python values a few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def text_blocks(rows: Iterable[tuple], characters: int = 2_000_000) -> Iterator[list[tuple]]:
    """Rows in lists whose texts, the last column, hold about so many characters together; a longer text comes alone."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        length = len(row[-1] or "")
        if held and size + length > characters:
            yield held
            held, size = [], 0
        held.append(row)
        size += length
    if held:
        yield held


def map_rows(frame: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], columns: dict[str, str]) -> DataFrame:
    """Apply a generator of tuples to each partition.

    `columns` names the output columns and their Spark types.  Output is
    sent on in batches bounded by rows and by the bytes of their strings.
    """
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in columns.items()])

    def batch_of(held: list[tuple]) -> pa.RecordBatch:
        values = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(values, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for row in rows(row_iterator(batches)):
            held.append(row)
            size += sum(len(v) for v in row if isinstance(v, (str, bytes)))
            if len(held) >= BATCH_ROWS or size >= BATCH_BYTES:
                yield batch_of(held)
                held, size = [], 0
        if held:
            yield batch_of(held)
        # The worker lives on for other stages.
        pa.default_memory_pool().release_unused()

    return frame.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def keep_rows(frame: DataFrame, keep: Callable[[], Callable[[str | None], bool]], column: str = "text") -> DataFrame:
    """The rows whose `column` passes a Python test, with all their columns.

    `keep` is called once per task and returns the test.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = keep()
        for batch in batches:
            mask = [test(value.as_py()) for value in batch.column(batch.schema.get_field_index(column))]
            yield batch.filter(pa.array(mask, type=pa.bool_()))

    return frame.mapInArrow(run, frame.schema)


def small_or_shuffled(stored: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A join side of numbers: broadcast when it has at most `rows` rows, else left to a shuffled join.

    `stored` is counted first, so it should be a checkpoint.
    """
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored


def stored(frame: DataFrame) -> DataFrame:
    """The frame as a Parquet table in the checkpoint folder.

    A join with it shuffles both sides anew, so adaptive execution can split the hot keys of the other side, which it
    can't where a side comes straight from an aggregate.
    """
    spark = frame.sparkSession
    folder = f"{checkpoint_dir(spark)}/table-{uuid4().hex}"
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
