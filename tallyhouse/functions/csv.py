"""Column expressions for parsing and formatting CSV text whose schema varies between files.

Spark's CSV reader aligns the files in a scan by column position and rewrites line endings inside
quotes. These expressions let each file have its own header and preserve its text exactly. Lines end
in LF or CRLF. A quoted field may contain separators, line breaks and doubled quotes. Backslashes,
and quotes that do not open a field, are treated as literal text.

The regexes behave identically in Java and Python, so text is split the same way whether it comes
from a table or a file.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# All quantifiers are possessive, so matching takes linear time and constant stack for any field.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def _escape_separator(separator: str) -> str:
    return f"\\u{ord(separator):04x}"


def record_pattern(separator: str = ",") -> str:
    """Return a regex for a non-empty record. An unclosed quote consumes the rest of the input."""
    quoted_field = (
        rf'(?<![^{_escape_separator(separator)}\n])"{_QUOTED_CONTENT_PATTERN}"?+'
    )
    return rf'(?:[^"\r\n]++|{quoted_field}|"|\r(?!\n))++'


def unclosed_quote_pattern(separator: str = ",") -> str:
    """Return a regex that matches text containing a quoted field with no closing quote."""
    field_char = rf"[^{_escape_separator(separator)}\n]"
    return rf'\A(?:[^"]++|(?<!{field_char})"{_QUOTED_CONTENT_PATTERN}"|(?<={field_char})")*+"'


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def records(text: Column, separator: str = ",") -> Column:
    """Split CSV text into an array of records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(record_pattern(separator)), 0)


def extract_first_record(text: Column, separator: str = ",") -> Column:
    """Return the first record in the text, or null if there is none."""
    return F.regexp_substr(text, F.lit(record_pattern(separator)))


def has_unclosed_quote(text: Column, separator: str = ",") -> Column:
    """Check whether the text ends inside a quoted field, making record boundaries ambiguous."""
    return text.rlike(unclosed_quote_pattern(separator))


def split_raw_fields(record: Column, separator: str = ",") -> Column:
    """Split a record into an array of fields, preserving their quotes."""
    escaped_separator = _escape_separator(separator)
    field_pattern = F.lit(
        rf'((?:"{_QUOTED_CONTENT_PATTERN}")?+[^{escaped_separator}]*+){escaped_separator}'
    )
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), field_pattern, 1
    )
    return F.when(record.contains('"'), raw_fields).otherwise(_split(record, separator))


def _split(record: Column, separator: str) -> Column:
    # Java's split has a fast path for a single escaped character that skips regex compilation.
    return F.split(record, "\\" + separator, -1)


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def parse_record(record: Column, separator: str = ",") -> Column:
    """Parse a record into an array of unquoted field values."""
    unquoted = F.transform(split_raw_fields(record, separator), unquote)
    return F.when(record.contains('"'), unquoted).otherwise(_split(record, separator))


def format_record(values: Column, separator: str = ",") -> Column:
    """Format values as a CSV record with minimal quoting; the inverse of ``parse_record``.

    Nulls are written as empty fields.
    """
    special_char_pattern = (
        rf'["\r\n{_escape_separator(separator)}{_escape_separator(BYTE_ORDER_MARK)}]'
    )

    def quote_if_needed(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(special_char_pattern), quoted).otherwise(value)

    # Few records need quoting, so check the whole record once before checking individual fields.
    needs_quotes = F.concat_ws("", values).rlike(special_char_pattern)
    fields = F.when(needs_quotes, F.transform(values, quote_if_needed)).otherwise(
        values
    )
    is_non_empty = (F.size(values) > 1) | (F.get(values, 0) != "")
    return F.when(
        is_non_empty, F.array_join(fields, separator, null_replacement="")
    ).otherwise('""')
