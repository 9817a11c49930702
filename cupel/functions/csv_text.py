"""Parse CSV stored in a string column.

Spark's CSV reader applies one header to all files and reads both empty and missing cells as
null. These expressions use each document's own header and distinguish empty from missing cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers never backtrack, so cells of any length match in linear time with constant stack depth.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_ROW_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"


def split_csv_rows(text: Column) -> Column:
    """Split CSV text into non-empty rows. A line break inside double quotes does not end a row."""
    return F.regexp_extract_all(text, F.lit(_ROW_PATTERN), 0)


def split_csv_cells(row: Column) -> Column:
    """Split a CSV row into cells, removing only the quoting. Backslash is not an escape character."""
    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), row), F.lit(f",({_CELL_PATTERN})"), 1
        ),
        _unquote,
    )


def find_header_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in the header, or null if absent."""
    position_from_end = F.array_position(F.reverse(header), name)
    return F.when(position_from_end > 0, F.size(header) - position_from_end).cast("int")


def _unquote(cell: Column) -> Column:
    unquoted = F.regexp_replace(cell, r'\A"|"\z', "")
    return F.when(
        cell.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
