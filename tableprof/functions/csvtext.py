"""CSV records and fields as Spark column expressions.

Uploaded files arrive as bytes in a table. These expressions split a file's
text into CSV records and a record into fields, entirely with built-in
regular-expression functions, so parsing runs inside Spark tasks (one file
per row) and the records fan out as rows with ``posexplode``.

Dialect: comma separated, fields may be enclosed in double quotes, and a
quoted field may hold commas, line breaks and doubled quotes (``""`` is one
quote). Lines end at LF; a CR before it is not data. Blank lines are
skipped and a leading byte-order mark is ignored. Spaces are kept.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

#: One field: a quoted run at its start, which may span lines, and the text after
#: it; or plain text. A quote inside plain text, or one never closed, is ordinary.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^,\n]*+|[^,\n]*+)'

#: One CSV record (group 1) and the line break that ends it.
RECORD_PATTERN = rf"({_FIELD}(?:,{_FIELD})*+)(?:\n|$)"

#: One field (group 1) of a record that has a comma put before it.
FIELD_PATTERN = rf",({_FIELD})"

#: A quoted field: the run inside the quotes (group 1) and the text after it (group 2).
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'

#: A file's bytes as hexadecimal, split into LF-terminated lines (group 1);
#: matching whole byte pairs keeps the split on byte boundaries.
HEX_LINE_PATTERN = r"((?:[0-9A-F]{2})*?)(?:0A|$)"

BYTE_ORDER_MARK = "\ufeff"


def decoded_text(content: Column) -> Column:
    """Bytes as text, without a leading byte-order mark (check UTF-8 first)."""
    text = content.cast("string")
    return F.when(
        F.startswith(text, F.lit(BYTE_ORDER_MARK)), F.substring(text, 2, 2147483647)
    ).otherwise(text)


def bad_utf8_lines(content: Column) -> Column:
    """Number of LF-separated lines holding bytes that are not valid UTF-8.

    Works on the raw bytes, before any decoding could replace them.
    """
    lines = F.regexp_extract_all(F.hex(content), F.lit(HEX_LINE_PATTERN), 1)
    bad = F.filter(lines, lambda h: ~F.is_valid_utf8(F.unhex(h).cast("string")))
    return F.when(F.is_valid_utf8(content.cast("string")), F.lit(0)).otherwise(F.size(bad))


def records(text: Column) -> Column:
    """Array of the non-blank CSV records of ``text``, trailing CR removed."""
    raw = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    stripped = F.transform(raw, lambda r: F.regexp_replace(r, r"\r$", ""))
    return F.filter(stripped, lambda r: F.length(r) > 0)


def fields(record: Column) -> Column:
    """Array of the fields of one record, enclosing quotes and doubled quotes undone."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, unquote)


def unquote(field: Column) -> Column:
    """The value of a field as written: its quotes undone, text after the closing quote kept."""
    inner = F.replace(F.regexp_extract(field, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    value = F.concat(inner, F.regexp_extract(field, QUOTED_PATTERN, 2))
    return F.when(field.rlike(QUOTED_PATTERN), value).otherwise(field)


def repaired_names(raw: Column) -> Column:
    """The names of a header row, each given once.

    A blank name becomes ``Unnamed: <position>``. A name equal to an earlier one
    gets the first of the ends ``.1``, ``.2``, ... that makes it differ from all
    other names. Names that differ by case are different.
    """
    given = F.transform(raw, lambda name, i: F.when(F.coalesce(name, F.lit("")) == "", F.concat(F.lit("Unnamed: "), i)).otherwise(name))

    def once(names: Column) -> Column:
        def ended(taken: Column, name: Column) -> Column:
            ends = F.transform(F.sequence(F.lit(1), F.size(names)), lambda k: F.concat(name, F.lit("."), k))
            return F.get(F.array_except(ends, F.concat(taken, names)), F.lit(0))

        def add(taken: Column, name: Column) -> Column:
            return F.concat(taken, F.array(F.when(F.array_contains(taken, name), ended(taken, name)).otherwise(name)))

        return F.aggregate(names, F.array().cast("array<string>"), add)

    return F.element_at(F.transform(F.array(given), once), 1)


def repair_names(raw: list[str]) -> list[str]:
    """Header repair for a list of raw names (the rule of :func:`repaired_names`)."""
    given = [name or f"Unnamed: {i}" for i, name in enumerate(raw)]
    taken: set[str] = set()
    out = []
    for name in given:
        ends = (f"{name}.{k}" for k in itertools.count(1))
        out.append(next(e for e in ends if e not in taken and e not in given) if name in taken else name)
        taken.add(out[-1])
    return out
