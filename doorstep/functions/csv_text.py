"""Parse CSV from a string column in which each value is an entire file.

Spark's CSV reader takes paths and ``from_csv`` takes a single record, so neither can parse such a
value. The regexes use possessive quantifiers to avoid backtracking, regardless of cell length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.columns import ColumnOrName, as_column

_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
_CELL = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_CELL}(?:,{_CELL})*+)"
_QUOTED_BODY = r'^"((?:[^"]++|"")*+)"?'


def records(content: ColumnOrName) -> Column:
    """Split a file into records, header first, skipping empty lines and keeping quoted newlines."""
    return F.regexp_extract_all(content, F.lit(_NEXT_RECORD), 1)


def first_record(content: ColumnOrName) -> Column:
    """Return the header record, or null if the file has no records."""
    return F.nullif(F.regexp_extract(content, _NEXT_RECORD, 1), F.lit(""))


def ends_inside_quotes(line: ColumnOrName) -> Column:
    """Check whether a line has an unclosed quote, meaning its record continues on the next line."""
    line = as_column(line)
    return line.contains('"') & line.rlike(rf'^(?:{_CELL},)*+"(?:[^"]++|"")*+\z')


def cells(record: ColumnOrName) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""
    record = as_column(record)
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf"\G,({_CELL})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_BODY, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(cell, _QUOTED_BODY, "")
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)


def get_cell_by_name(header: ColumnOrName, row: ColumnOrName, name: str) -> Column:
    """Return the cell in the first column called ``name``, or null if either is missing."""
    return F.get(row, (F.array_position(header, name) - 1).cast("int"))
