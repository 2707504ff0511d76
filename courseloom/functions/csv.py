"""CSV parsing for an unknown number of columns, which Spark's fixed-schema from_csv cannot handle.

Strict parsing (file records): a quote starts a quoted field only as the field's first character. A
record is malformed if a quoted field is unterminated, or its closing quote is followed by anything
but a comma or the end of the record. A malformed record is limited to its first line, so it never
consumes subsequent records.

Lenient parsing (malformed lines): a quote toggles quoting at any position, and an unterminated
quote extends to the end of the line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_RECORD_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_VALID_RECORD = rf"{_RECORD_FIELD}(?:,{_RECORD_FIELD})*+"
_UNTERMINATED_RECORD = rf'(?:{_RECORD_FIELD},)*+"{_QUOTED_CONTENT}'
_RECORD = rf"(?:\A\x{{FEFF}})?+(?:\r?\n)*+({_VALID_RECORD}|(?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)"

_LINE_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_QUOTED_TEXT = rf'"({_QUOTED_CONTENT})(?:"|\z)'
_STRAY_QUOTE = r'^"[^",]*+,[^"]*+"'

CLOSED, OPEN, BROKEN = "closed", "open", "broken"


def split_records(content: Column | str) -> Column:
    """Split file content into records, dropping the BOM, line terminators and empty lines."""
    return F.array_remove(F.regexp_extract_all(content, F.lit(_RECORD), 1), "")


def first_record(content: Column | str) -> Column:
    """Return the first record as parsed by `split_records`, or an empty string if there is none."""
    return F.regexp_extract(content, _RECORD, 1)


def parse_record_fields(record: Column) -> Column:
    """Parse a record into unquoted, untrimmed fields. Return null if it is malformed."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_RECORD_FIELD})"), 1
    )
    unquoted = F.transform(fields, lambda field: _unquote(field, field.startswith('"')))
    return F.when(record.rlike(rf"\A{_VALID_RECORD}\z"), unquoted)


def quote_state_after(line: Column, inside: bool) -> Column:
    """Return the parser state after `line`: CLOSED, OPEN or BROKEN.

    If `inside` is true, the line continues a quoted field; otherwise it starts a new record.
    """
    text = F.concat(F.lit('"'), line) if inside else line
    return (
        F.when(~line.contains('"'), OPEN if inside else CLOSED)
        .when(text.rlike(rf"\A{_VALID_RECORD}\r?\z"), CLOSED)
        .when(text.rlike(rf"\A{_UNTERMINATED_RECORD}\z"), OPEN)
        .otherwise(BROKEN)
    )


def split_fields(line: Column | str) -> Column:
    """Leniently split a malformed line into unquoted, untrimmed fields.

    Inside quotes, a doubled quote is an escaped quote.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_LINE_FIELD), 1)
    return F.transform(fields, lambda field: _unquote(field, field.contains('"')))


def _unquote(field: Column, is_quoted: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_TEXT, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)


def has_stray_quote(line: Column) -> Column:
    """Return true if the line starts with a quote that would enclose the first field delimiter."""
    return line.rlike(_STRAY_QUOTE)
