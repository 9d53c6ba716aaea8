"""Writer for formats in which each file is a complete document, such as a GeoJSON collection."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldtally.session import run_concurrently
from fieldtally.sources import files

# File systems that can rename a file without copying it.
_ATOMIC_RENAME_SCHEMES = ("file:", "hdfs:", "viewfs:")


@dataclass(frozen=True)
class DocumentFormat:
    """File layout: ``opening``, one record per line, ``closing``. ``separator`` prefixes all but the first record."""

    extension: str
    opening: str
    closing: str
    separator: str = ""


def write_documents(df: DataFrame, folder: str, doc_format: DocumentFormat) -> None:
    """Write a single string column to a new folder, one document per partition. Empty input yields an empty document.

    Records are streamed in Arrow batches, so there is no shuffle and no document is ever held in memory. On object
    stores the files keep Spark's ``.txt`` extension, because renaming would copy them all.
    """
    spark = df.sparkSession
    header = doc_format.opening
    footer = doc_format.closing
    separator = doc_format.separator

    def wrap_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def to_batch(lines) -> pa.RecordBatch:
            return pa.record_batch({"line": lines})

        header_written = False
        for records in filter(
            len, (batch.column(0).cast(pa.string()).drop_null() for batch in batches)
        ):
            if not header_written:
                yield to_batch([header, records[0].as_py()])
                header_written, records = True, records[1:]
            yield to_batch(pc.binary_join_element_wise("", records, separator))
        if header_written:
            yield to_batch([footer])
        elif TaskContext.get().partitionId() == 0:
            yield to_batch([header, footer])

    def replace_extension(name: str) -> None:
        files.rename(
            spark,
            f"{folder}/{name}",
            f"{folder}/{name.removesuffix('.txt')}.{doc_format.extension}",
        )

    files.require_not_exists(spark, folder)
    # A null placeholder row guarantees at least one task, so that empty input still produces a document.
    padded_df = df.union(spark.range(1, numPartitions=1).selectExpr("string(NULL)"))
    padded_df.mapInArrow(wrap_partition, "line string").write.option(
        "maxRecordsPerFile", 0
    ).text(folder)
    if files.qualify_path(spark, folder).startswith(_ATOMIC_RENAME_SCHEMES):
        run_concurrently(spark, replace_extension, files.list_names(spark, folder))
