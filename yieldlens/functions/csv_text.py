"""Column expressions for parsing CSV text stored in a string column.

Fields are comma-delimited. A double quote at the start of a field opens a quoted field, which may contain commas,
line breaks and quotes escaped by doubling. A quote in any other position, or one that is never closed, is a literal
character, as is a backslash. Lines end in LF or CRLF. All patterns use possessive quantifiers, so they run in
linear time with constant stack depth regardless of input length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    when,
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'"(?<![^,\n]"){_QUOTED_CONTENT}"'
_UP_TO_UNCLOSED_QUOTE = rf'(?:[^"]++|{_QUOTED_FIELD}|(?<=[^,\n])")*+'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED_FIELD}|"|\r(?!\n|\z))++'
_FIELD_AND_COMMA = rf"((?:{_QUOTED_FIELD})?+[^,]*+),"
_MAX_COMMAS_PER_LINE_TEMPLATE = r"\A(?:[^,\n]*+(?:,[^,\n]*+){0,%d}+(?:\n|\z))*+\z"
_BYTE_ORDER_MARK = "\ufeff"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def first_record(text: Column) -> Column:
    """Return the first CSV record, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def split_records(text: Column) -> Column:
    """Split CSV text into an array of records, dropping line terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def quote_state_transitions(line: Column) -> dict[str, Column]:
    """Return boolean columns describing how a line changes the quote state of multiline CSV text.

    ``opens`` is true if the line ends inside a quoted field when it starts outside one. ``keeps_open`` is true if
    it ends inside a quoted field when it starts inside one. ``can_close`` is true if it contains a quote that would
    close a field opened on an earlier line.
    """
    has_quote = line.contains('"')
    return {
        "opens": has_quote & line.rlike(rf'\A{_UP_TO_UNCLOSED_QUOTE}"'),
        "keeps_open": ~has_quote
        | line.rlike(rf'\A{_QUOTED_CONTENT}(?:\z|"{_UP_TO_UNCLOSED_QUOTE}")'),
        "can_close": has_quote & line.rlike(rf'\A{_QUOTED_CONTENT}"'),
    }


def split_fields(record: Column) -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    stripped = regexp_replace(field, r'\A"|"\z', "")
    return when(
        field.startswith('"'), replace(stripped, lit('""'), lit('"'))
    ).otherwise(field)


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def count_fields(record: Column) -> Column:
    """Count the fields in a record."""
    return when(record.contains('"'), size(split_fields(record))).otherwise(
        count_occurrences(record, ",") + 1
    )


def has_record_wider_than(text: Column, max_fields: Column) -> Column:
    """Return whether any record in the text has more than ``max_fields`` fields."""
    without_quoted_fields = when(
        text.contains('"'), regexp_replace(text, _QUOTED_FIELD, "")
    ).otherwise(text)
    return ~regexp_like(
        without_quoted_fields,
        format_string(_MAX_COMMAS_PER_LINE_TEMPLATE, max_fields - 1),
    )
