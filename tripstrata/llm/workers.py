"""Python worker utilities: ship this package to executors and process text in size-bounded chunks."""

from __future__ import annotations

import ctypes
import io
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripstrata.llm.files import write_atomic
from tripstrata.sources.scratch import ScratchFolder

# Intermediate arrays use roughly 30x the memory of the input text.
PORTION_BYTES = 3 * 1024 * 1024

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()

# malloc_trim is only available in glibc.
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, even if it is only installed on the driver."""
    sc, root = spark.sparkContext, files("tripstrata")
    if sc in _contexts_with_package or not isinstance(root, Path):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source in root.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    path = f"{ScratchFolder(spark, 'tripstrata').path}.zip"
    write_atomic(path, buffer.getvalue())
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a DDL string such as ``"a long, b string"`` to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def chunk_slices(*text_columns: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``PORTION_BYTES`` across the given text columns. A single row is never split."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in text_columns
    )
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION_BYTES)) + 1).tolist(),
        len(sizes),
    ]
    for start, end in pairwise(boundaries):
        yield slice(start, end)
        release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and NumPy otherwise retain their peak allocations, even in idle workers."""
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


def map_texts(
    documents: DataFrame, describe: Callable[[pa.Array], list], columns: str
) -> DataFrame:
    """Return ``doc_id`` and ``columns`` for each row. ``describe`` maps a chunk of texts to one array per column."""
    ship_package(documents.sparkSession)
    schema = arrow_schema(columns := f"doc_id long, {columns}")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in (
            batch[chunk].columns
            for batch in batches
            for chunk in chunk_slices(batch[1])
        ):
            yield pa.record_batch([ids, *describe(texts)], schema=schema)

    return documents.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        process_batches, columns
    )


def apply_text_udf(
    spark: SparkSession, describe: Callable[[pa.Array], list], columns: str
) -> Column:
    """Like :func:`map_texts`, but return a struct column. Best for small results: each batch's output is buffered."""
    ship_package(spark)
    schema = arrow_schema(columns)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(describe(texts[chunk]), schema=schema)
            for chunk in chunk_slices(texts)
        ]
        return pa.concat_batches(results).to_struct_array()

    return F.arrow_udf(process_batch, columns)(sanitized_text())


def sanitized_text() -> Column:
    """Make ``text`` safe to decode in Python: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))
