"""Lossless CSV reading and writing.

Strings containing a delimiter, quote or line break are quoted, with embedded quotes doubled. Null is an empty field
and the empty string is ``""``. Leading and trailing whitespace is preserved, and arrays and structs are serialized
as JSON. Nearly all of this differs from Spark's defaults.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType

from fieldtally.functions.numbers import plain_text
from fieldtally.sources import files

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _columns_of_type(rows: DataFrame, *data_types: type[DataType]) -> list[str]:
    return [
        field.name for field in rows.schema if isinstance(field.dataType, data_types)
    ]


def write_csv(
    rows: DataFrame, folder: str, delimiter: str = ",", partition_by: str | None = None
) -> DataFrame:
    """Write CSV files with headers to a new folder, and return a DataFrame that reads them back."""
    files.require_not_exists(rows.sparkSession, folder)
    flat_df = rows.withColumns(
        {
            name: F.to_json(name)
            for name in _columns_of_type(rows, ArrayType, StructType)
        }
    )
    formatted_df = flat_df.withColumns(
        {name: plain_text(name) for name in _columns_of_type(rows, DecimalType)}
    )
    writer = formatted_df.write.options(
        **_CSV_OPTIONS, sep=delimiter, nullValue="", emptyValue='""'
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(folder)
    return read_csv(rows.sparkSession, folder, flat_df.schema, delimiter)


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, delimiter: str = ","
) -> DataFrame:
    # Spark reads an empty field as nullValue, then converts any string equal to nullValue to null.
    # A random sentinel cannot collide with the data, so "" remains an empty string.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, sep=delimiter, nullValue=uuid.uuid4().hex
    )
    return reader.options(multiLine=True, mode="FAILFAST").csv(folder)
