"""Patterns and expressions for parsing the records and fields of CSV exports."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract_all

MISSING_VALUES = ("", "NA")
# A record ends at an unquoted line break. A field follows a comma; group 1 captures its content.
RECORD_PATTERN = r'(?:[^"\r\n]+|"[^"]*"?|\r(?!\n))++'
_FIELD_PATTERN = r',"?+((?<=")(?:[^"]+|"")*+|[^,]*)[^,]*'


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip their enclosing quotes. Inner quotes stay escaped."""
    return regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)


def unescape_quotes(field: str) -> str:
    """Return SQL that unescapes doubled quotes in a field."""
    return f"""replace({field}, '""', '"')"""


def null_if_missing(field: str) -> str:
    """Return SQL for a field's unescaped value, or null if it is missing."""
    return f"if({field} IN {MISSING_VALUES}, NULL, {unescape_quotes(field)})"
