"""What the text operators share: table access and Arrow-batch mapping."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlens import session
from meterlens.sources import tables

TOKENIZER_DIR = "TOKENIZER_DIR"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.load(spark, tables_dir, name)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR], name)


def id_fold(column: str, folds: int) -> Column:
    """A stable fold number: CRC-32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds


def worker_copy(shared: Broadcast, make: Callable[..., object]) -> object:
    """``make(**values)`` of a broadcast dict, made once per Python worker.

    A worker keeps its copy of a broadcast value from task to task, so caches inside
    the made object live on as well.
    """
    values = shared.value
    if "_made" not in values:
        values["_made"] = make(**values)
    return values["_made"]


def send_few_rows(spark: SparkSession, most_rows: int = 1000) -> None:
    """Send at most ``most_rows`` rows at a time to Python workers, unless the session sets
    a number of its own. Spark's default is made for short rows: ten thousand texts at a
    time take much memory in the executor and again in the worker."""
    if spark.conf.get(BATCH_ROWS, None) is None:
        spark.conf.set(BATCH_ROWS, most_rows)


def pieces(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Halves of a batch, and halves of these, until each is small or a single row."""
    if batch.nbytes <= most_bytes or batch.num_rows < 2:
        yield batch
    else:
        middle = batch.num_rows // 2
        yield from pieces(batch.slice(0, middle), most_bytes)
        yield from pieces(batch.slice(middle), most_bytes)


def add_columns(
    df: DataFrame,
    text: str,
    fields: str,
    start: Callable[[], Callable[[list], list[list]]],
    keep: list[str] | None = None,
    as_bytes: bool = False,
    most_bytes: int = 4 << 20,
) -> DataFrame:
    """Append the columns ``fields`` (a DDL list) computed from column ``text``.

    ``start`` runs once per task, on the executor, and returns the function that
    turns one batch's texts (``None`` for NULL) into one list per new column.
    ``keep`` lists the input columns to carry along (default: all); an input
    column with the name of a new one is replaced.
    """
    session.ship_package()
    send_few_rows(df.sparkSession)
    added = StructType.fromDDL(fields)
    new = {f.name.lower() for f in added}
    names = [n for n in (df.columns if keep is None else keep) if n.lower() not in new]
    # A text that is carried along goes to the worker once.
    source = df.select(*names) if text in names else df.select(*names, F.col(text).alias("_input_text"))
    place = source.columns.index(text if text in names else "_input_text")
    n_kept = len(names)
    schema = StructType([*source.schema.fields[:n_kept], *added.fields])
    out_names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added]
        work = start()
        for batch in (p for b in batches for p in pieces(b, most_bytes)):
            texts = batch.column(place)
            if as_bytes:
                texts = texts.cast(pa.binary())
            columns = [pa.array(v, type=t) for v, t in zip(work(texts.to_pylist()), types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_kept], *columns], names=out_names)

    return source.mapInArrow(run, schema)


def map_batches(
    df: DataFrame, fields: str, start: Callable[[], Callable[[pa.RecordBatch], list]], most_bytes: int = 4 << 20
) -> DataFrame:
    """Turn each Arrow batch of ``df`` into any number of rows with columns ``fields``.

    ``start`` runs once per task and returns the function that gives one list or
    array per column for a batch of at most ``most_bytes``, or one row.
    """
    session.ship_package()
    send_few_rows(df.sparkSession)
    schema = StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        work = start()
        for batch in (p for b in batches for p in pieces(b, most_bytes)):
            columns = [pa.array(v, type=f.type) for v, f in zip(work(batch), target, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)


def map_stream(
    df: DataFrame, fields: str, start: Callable[[], Callable[[Iterator[pa.RecordBatch]], Iterator[list]]]
) -> DataFrame:
    """Turn each partition's stream of Arrow batches into rows with columns ``fields``.

    ``start`` runs once per task and returns the function that turns the batches into
    lists of columns. Use it where rows that follow each other belong together.
    """
    session.ship_package()
    send_few_rows(df.sparkSession)
    schema = StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        for found in start()(batches):
            columns = [pa.array(v, type=f.type) for v, f in zip(found, target, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)


def byte_texts(column: pa.Array) -> list[bytes]:
    """A string column's UTF-8 bytes, NULL as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
