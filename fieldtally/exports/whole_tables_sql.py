"""DuckDB SQL equivalent of the exported tables' column statistics, computed from the source tables."""

from pyspark.sql.types import StringType

from fieldtally.schemas import SNAPSHOT_TABLES

EXPORT_TABLES_CSV = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
               count({column.name}) AS filled_count, count(DISTINCT {column.name}) AS distinct_count,
               if({column.dataType == StringType()}, coalesce(sum(length({column.name}::VARCHAR)), 0), NULL)::BIGINT
                   AS text_length
        FROM {table}"""
    for table, schema in SNAPSHOT_TABLES.items()
    for column in schema
)
