"""Parse and format CSV in a string column, for files with different headers.

Spark's CSV source requires one schema for all files. These expressions are schema-independent, so
a single job can parse or write any number of files with different columns.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from casetide.functions.arguments import ColumnOrName, as_column

# A quote opens a quoted section only at the start of a field. The quantifiers are possessive, so
# matching takes linear time and constant stack space on input of any length.
_QUOTED = r'(?:"(?:[^"]++|"")*+"?+)?+'
_FIELD_IN_FILE = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\z)({_FIELD_IN_FILE}(?:,{_FIELD_IN_FILE})*+)(?:\r?\n|\z)"
_FIELD_AFTER_COMMA = rf",({_QUOTED}[^,]*+)"
_OUTER_QUOTES = r'\A"((?:[^"]++|"")*+)"?+'


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, keeping empty ones and dropping LF or CRLF terminators."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 1)


def split_fields(record: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields. An empty record yields an empty array."""
    record = as_column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1
    )
    return (
        F.when(record == "", F.array())
        .when(record.contains('"'), F.transform(raw_fields, _unquote))
        .otherwise(F.split(record, ","))
    )


def format_record(fields: ColumnOrName) -> Column:
    """Format an array of strings as a CSV record. Nulls are written as empty fields."""
    record = F.array_join(F.transform(fields, _quote), ",", "")
    is_single_empty_field = (F.size(fields) == 1) & (record == "")
    return F.when(is_single_empty_field, F.lit('""')).otherwise(record)


def _quote(field: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(field.rlike('[",\r\n]'), quoted).otherwise(field)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _OUTER_QUOTES, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, _OUTER_QUOTES, "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
