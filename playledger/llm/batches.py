"""Apply NumPy functions to a DataFrame's text column in size-bounded slices."""

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import playledger
from playledger.llm.arrays import run_starts
from playledger.sources.scratch import create_app_scoped_folder

# Sized so that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Several copies of each batch are held off-heap, so Spark's 64 MB default is too large for text.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_RESULT_COLUMN = "_playledger_annotations"
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield slices of about :data:`SLICE_BYTES` as UTF-8 bytes. Texts are never split, and nulls become empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    for start, end in pairwise([*run_starts(slice_ids), len(texts)]):
        yield slice(start, end), texts[start:end].to_pylist()


def annotate(
    df: DataFrame,
    compute_fn: Callable[[list[bytes]], Mapping],
    output_ddl: str,
    text_col: Column | str = "text",
) -> DataFrame:
    """Add the columns in ``output_ddl``. ``compute_fn`` maps a list of texts to values keyed by column name.

    Only the text column is sent to Python, and there is no shuffle. Columns with the same names are overwritten.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for texts in batches:
            results = [
                pa.RecordBatch.from_pydict(compute_fn(text_slice), arrow_schema)
                for _, text_slice in text_slices(texts)
            ]
            yield pa.Table.from_batches(
                results, arrow_schema
            ).to_struct_array().combine_chunks()
        release_memory()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    annotated = df.withColumn(
        _RESULT_COLUMN, compute_annotations.asNondeterministic()(text_col)
    )
    return annotated.withColumns(
        {name: col(_RESULT_COLUMN)[name] for name in schema.names}
    ).drop(_RESULT_COLUMN)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across jobs and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers, and cap the Arrow batch size unless it is already configured."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless it runs from an archive submitted with the job."""
    package_dir = Path(playledger.__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = create_app_scoped_folder(spark) / "playledger-workers.zip"
    zip_path.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified())
    _contexts_with_package.add(spark.sparkContext)
