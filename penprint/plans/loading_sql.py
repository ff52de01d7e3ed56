"""DuckDB SQL for loading CSV exports and upserting the tweet feed."""

from penprint.plans.corpus_sql import CLEAN_COLUMNS
from penprint.plans.matrices_sql import AUTHOR_MATRIX, clean_cells
from penprint.sources.exports import EXPORT_SCHEMA

_RECORDS = r"""(
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY record_num) AS header
FROM (SELECT file_id, record_num,
             list_transform(
                 regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
                 lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS fields
      FROM (SELECT file_id, generate_subscripts(records, 1) - 1 AS record_num,
                   unnest(records) AS record
            FROM (SELECT file_id, regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                                                     '(?:[^"\r\n]|"[^"]*")+') AS records
                  FROM tweet_files))))"""


def _null_if_missing(field: str) -> str:
    return f"nullif(nullif({field}, ''), 'NA')"


def _field_by_name(name: str) -> str:
    return _null_if_missing(f"fields[list_position(header, '{name}')]")


def _cast_sql(expr: str, data_type: str) -> str:
    return {
        "string": expr,
        "long": rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS BIGINT), NULL)",
        "boolean": f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    }[data_type]


_TYPED_COLUMNS = ", ".join(
    f"{_cast_sql(_field_by_name(name), data_type)} AS {name}"
    for name, data_type in EXPORT_SCHEMA.items()
)
EXPORTED_TWEETS = f"""
SELECT * RENAME (id AS tweet_id)
FROM (SELECT file_id, record_num, {_TYPED_COLUMNS} FROM {_RECORDS} WHERE record_num > 0)"""

_BAD_VALUES = " UNION ALL ".join(
    f"""
SELECT file_id, record_num, 'bad_value', '{name}', {_field_by_name(name)} FROM records
WHERE record_num > 0 AND len(fields) = len(header)
  AND {_field_by_name(name)} IS NOT NULL AND {_cast_sql(_field_by_name(name), data_type)} IS NULL"""
    for name, data_type in EXPORT_SCHEMA.items()
)
EXPORT_VALIDATION_ERRORS = f"""
WITH records AS {_RECORDS}
SELECT file_id, record_num, 'missing_column' AS problem, column_name, NULL::VARCHAR AS found
FROM (SELECT *, unnest({list(EXPORT_SCHEMA)}) AS column_name FROM records WHERE record_num = 0)
WHERE NOT list_contains(header, column_name)
UNION ALL
SELECT file_id, record_num, 'field_count', '*', len(fields)::VARCHAR FROM records
WHERE len(fields) <> len(header)
UNION ALL {_BAD_VALUES}"""

EXPORT_COLUMN_TYPES = rf"""
SELECT *, CASE n_values WHEN 0 THEN 'unknown' WHEN n_boolean THEN 'boolean'
              WHEN n_integer THEN 'integer' WHEN n_number THEN 'number' ELSE 'string'
          END AS inferred_type
FROM (SELECT column_name, count(DISTINCT file_id) AS n_files, count(value) AS n_values,
             count({_cast_sql("value", "boolean")}) AS n_boolean,
             count({_cast_sql("value", "long")}) AS n_integer,
             count(*) FILTER (regexp_full_match(value, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'))
                 AS n_number
      FROM (SELECT file_id, header[place] AS column_name,
                   if(record_num > 0, {_null_if_missing("fields[place]")}, NULL) AS value
            FROM (SELECT *, generate_subscripts(header, 1) AS place FROM {_RECORDS}))
      GROUP BY column_name)"""

CLEAN_EXPORTED_TWEETS = f"""
SELECT row_number() OVER (ORDER BY file_id, record_num) AS tweet_num, {CLEAN_COLUMNS}
FROM ({EXPORTED_TWEETS})"""

LATEST_DELIVERIES = """(
SELECT * FROM tweet_feed WHERE tweet_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at DESC, delivery_id DESC) = 1
)"""

MERGED_TWEETS = f"""
SELECT *, 'kept' AS outcome FROM tweets ANTI JOIN tweet_feed USING (tweet_id)
UNION ALL
SELECT * EXCLUDE (delivery_id, received_at),
       if(tweet_id IN (SELECT tweet_id FROM tweets), 'updated', 'inserted')
FROM {LATEST_DELIVERIES}"""

REFRESHED_AUTHOR_MATRIX = f"""
SELECT author, term, fresh.n, coalesce(stale.n, 0) AS n_before
FROM ({clean_cells(f"({MERGED_TWEETS}) WHERE handle IS NOT NULL", "handle AS author")}) fresh
LEFT JOIN ({AUTHOR_MATRIX}) stale USING (author, term)"""

EXPORTED_CELLS = f"""
SELECT file_id, record_num, column_name, data_type,
       try_cast(if(data_type = 'boolean', value, NULL) AS BOOLEAN) AS as_boolean,
       try_cast(if(data_type = 'bigint', value, NULL) AS BIGINT) AS as_bigint,
       try_cast(if(data_type = 'double', value, NULL) AS DOUBLE) AS as_double,
       if(data_type = 'string', value, NULL) AS as_string
FROM (SELECT *, {_null_if_missing("fields[list_position(header, column_name)]")} AS value,
             CASE inferred_type WHEN 'boolean' THEN 'boolean' WHEN 'integer' THEN 'bigint'
                 WHEN 'number' THEN 'double' ELSE 'string' END AS data_type
      FROM {_RECORDS}, ({EXPORT_COLUMN_TYPES}) WHERE record_num > 0)"""

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}(:[0-5]\d(\.\d+)?)?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"
EXPORTED_TIMES = rf"""
WITH cells AS (
    SELECT file_id, record_num, header[place] AS column_name, {_null_if_missing("fields[place]")} AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS place FROM {_RECORDS} WHERE record_num > 0)
), parts AS (
    SELECT *, regexp_extract(if(regexp_full_match(value, '{_TIMESTAMP_PATTERN}'), value, NULL),
        '^(.{{10}}).?(\d*):?(\d*):?(\d*)\.?(\d*)([+-]?)(\d*):?(\d*)',
        ['d', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']) AS p
    FROM cells
), times AS (
    SELECT *, try_cast(p.d AS DATE) + to_microseconds(rpad(p.fraction, 6, '0')::BIGINT + 1000000 * (
        3600 * ('0' || p.h)::BIGINT + 60 * ('0' || p.m)::BIGINT + ('0' || p.s)::BIGINT
        - 3600 * (p.sign || '0' || p.zone_h)::BIGINT - 60 * (p.sign || '0' || p.zone_m)::BIGINT
    )) AS moment
    FROM parts
), kinds AS (
    SELECT file_id, column_name, if(max(length(value)) = 10, 'date', 'timestamp') AS data_type
    FROM times GROUP BY ALL HAVING count(value) > 0 AND count(moment) = count(value)
)
SELECT file_id, record_num, column_name, data_type,
       if(data_type = 'date', moment::DATE, NULL) AS as_date,
       if(data_type = 'date', NULL, moment) AS as_timestamp
FROM times JOIN kinds USING (file_id, column_name)"""
