"""Helpers for running vectorised text processing inside Spark tasks, in size-limited blocks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

import plaintmart
from plaintmart.llm.arrays import slice_by_budget
from plaintmart.llm.frames import with_fields
from plaintmart.operators.frames import ColumnTypes, to_ddl
from plaintmart.session import get_shared_folder

# Intermediate arrays use tens of bytes per byte of text. This block size keeps them close to the CPU cache size.
BLOCK_BYTES = 1024 * 1024

_SOURCE_ARCHIVE_NAME = "plaintmart-sources.zip"
_distribution_lock = Lock()


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that split ``texts`` into blocks of whole texts. A text over ``block_bytes`` gets its own block."""
    yield from slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, block_bytes
    )
    # Workers are reused across tasks, and Arrow would otherwise hold this memory for the worker's lifetime.
    pa.default_memory_pool().release_unused()


def with_text_fields(
    df: DataFrame,
    text_col: str,
    fields: ColumnTypes,
    compute: Callable[[pa.Array], pa.StructArray],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``fields`` by applying ``compute`` to blocks of ``text_col``, without a shuffle."""
    distribute_package(df.sparkSession)

    def compute_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts[block]) for block in iter_text_blocks(texts, block_bytes)]
        )

    return with_fields(
        df,
        arrow_udf(compute_in_blocks, to_ddl(fields))(col(text_col).cast("string")),
        fields,
    )


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors via the shared folder, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_root = Path(plaintmart.__file__).parent
    with _distribution_lock:
        if not package_root.is_dir() or any(
            file.endswith(_SOURCE_ARCHIVE_NAME) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(
                [*package_root.rglob("*.py"), *package_root.rglob("*.txt")]
            ):
                archive.writestr(
                    source.relative_to(package_root.parent).as_posix(),
                    source.read_bytes(),
                )
        path = spark._jvm.org.apache.hadoop.fs.Path(
            f"{get_shared_folder(spark)}/sources-{uuid.uuid4().hex}/{_SOURCE_ARCHIVE_NAME}"
        )
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        stream = fs.create(path)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(path).toUri().toString())
