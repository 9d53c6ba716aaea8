"""DuckDB SQL for parsing and validating raw deliveries."""

from fieldtally.schemas import SNAPSHOT_TABLES

_NUMBER = r"-?\d+(\.\d+)?([eE][-+]?\d+)?"
_TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "int": r"-?\d+",
    "smallint": r"-?\d+",
    "decimal(15,10)": _NUMBER,
    "double": _NUMBER,
    "date": r"\d{4}-\d\d-\d\d",
    "boolean": "(?i)t|f|true|false",
    "string": "(?s).{1,255}",
}
_EXTRA_CHECKS = {
    "extension": "length({0}) <= 5",
    "ancestry": r"regexp_full_match({0}, '\d+(/\d+)*')",
    "observed_on": "{0} >= '0001'",
    "anomaly_score": "isfinite(try_cast({0} AS DOUBLE))",
    "rank_level": "isfinite(try_cast({0} AS DOUBLE))",
}


def _cast_sql(name: str, dtype: str, text: str) -> str:
    if name.endswith("_uuid"):
        return f"CASE WHEN try_cast({text} AS UUID)::VARCHAR = lower({text}) THEN lower({text}) END"
    is_valid = f"regexp_full_match({text}, '{_TYPE_PATTERNS[dtype]}') AND {_EXTRA_CHECKS.get(name, 'true').format(text)}"
    return f"CASE WHEN {is_valid} THEN try_cast({text} AS {dtype}) END"


def _validated_lines_sql(table: str) -> str:
    columns = list(enumerate(SNAPSHOT_TABLES[table], start=1))
    casts = (
        f"{_cast_sql(c.name, c.dataType.simpleString(), f'fields[{i}]')} AS {c.name}"
        for i, c in columns
    )
    error_cases = (
        f"WHEN {c.name} IS NULL AND (fields[{i}] != '' OR NOT {c.nullable}) THEN {i}"
        for i, c in columns
    )
    return f"""(
    SELECT *, CASE WHEN len(fields) != {len(columns)} THEN 'field_count' WHEN fields[offender] = '' THEN 'missing_key'
                   WHEN offender IS NOT NULL THEN 'bad_value' END AS reason,
           {SNAPSHOT_TABLES[table].names}[offender] AS column_name
    FROM (SELECT *, CASE WHEN len(fields) != {len(columns)} THEN NULL {" ".join(error_cases)} END AS offender
          FROM (SELECT *, {", ".join(casts)}
                FROM (SELECT *, string_split(line_text, chr(9)) AS fields
                      FROM dump_lines WHERE file_name = '{table}.csv' AND line_no != 1)))
)"""


def valid_rows_sql(table: str) -> str:
    """Build a subquery that parses a table's valid data lines into typed rows with ``dump_id`` and ``line_no``."""
    columns = ", ".join(SNAPSHOT_TABLES[table].names)
    return f"(SELECT dump_id, line_no, {columns} FROM {_validated_lines_sql(table)} WHERE reason IS NULL)"


DUMP_REJECTS = " UNION ALL ".join(
    f"SELECT dump_id, file_name, line_no, reason, column_name, line_text FROM {_validated_lines_sql(table)} WHERE reason IS NOT NULL"
    for table in SNAPSHOT_TABLES
)

DUMP_FILE_VALIDATION = f"""
SELECT dump_id, file_name, count(line_no) > 0 AS present,
       count(*) FILTER (line_no = 1 AND starts_with(l.line_text, first_column)) > 0 AS header_ok,
       count(*) FILTER (line_no != 1) AS data_lines, count(reason) AS malformed_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_malformed_line,
       header_ok AND malformed_lines = 0 AS loadable
FROM (SELECT DISTINCT dump_id, unnest(['sightings.csv', 'photos.csv', 'taxa.csv', 'observers.csv']) AS file_name,
             unnest(['sighting_uuid', 'photo_uuid', 'taxon_id', 'observer_id']) AS first_column
      FROM dump_lines)
LEFT JOIN dump_lines l USING (dump_id, file_name)
LEFT JOIN ({DUMP_REJECTS}) USING (dump_id, file_name, line_no)
GROUP BY dump_id, file_name
"""
