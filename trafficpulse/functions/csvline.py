"""Judge raw CSV lines of the offence feed without a CSV reader.

A well-formed record has six comma-separated fields. A field opening with a
double quote runs to its closing quote (a doubled quote is one quote) and must
be followed by a comma or the end; a double quote inside an unquoted field is
plain text. All checks are Java regular expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trafficpulse.schema import CSV_HEADER

_QUOTED = r'"(?:[^"]|"")*+"'
_UNQUOTED = r'(?!")[^,]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
INTEGER = r"\A[+-]?[0-9]+\z"
# A whole record with an id that surely fits 64 bits; other lines are diagnosed.
WELL_FORMED = rf"\A\ufeff?[+-]?[0-9]{{1,18}}(?:,{_FIELD}){{FIELDS}}\r?\z"


def judged_text(line: Column) -> Column:
    """The line without one trailing carriage return and a leading byte-order mark."""
    return F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), "\\A\ufeff", "")


def field_count(text: Column) -> Column:
    """Number of fields of a well-quoted line: quoted fields are emptied, then
    the remaining commas are counted."""
    unquoted = F.regexp_replace(text, rf"(\A|,){_QUOTED}", "$1")
    return F.size(F.split(unquoted, ",", -1))


def first_field_value(text: Column) -> Column:
    """The first field's value, with surrounding quotes removed and doubled quotes undone."""
    raw = F.regexp_extract(text, rf"\A({_QUOTED}|[^,]*)", 1)
    inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)\A"(.*)"\z', 1), '""', '"')
    return F.when(raw.startswith('"'), inner).otherwise(raw)


def line_problem(line: Column, fields: int = 6, header: str = CSV_HEADER) -> Column:
    """The first problem of a line, or NULL for a header or well-formed record:
    blank, bad_quote, too_few_fields, too_many_fields, bad_id."""
    text = judged_text(line)
    n = field_count(text)
    first = first_field_value(text)
    id_ok = first.rlike(INTEGER) & first.try_cast("bigint").isNotNull()
    return (
        F.when(line.rlike(WELL_FORMED.replace("FIELDS", str(fields - 1))), F.lit(None).cast("string"))
        .when(text == F.lit(header), F.lit(None).cast("string"))
        .when(text == F.lit(""), F.lit("blank"))
        .when(~text.rlike(WELL_QUOTED), F.lit("bad_quote"))
        .when(n < fields, F.lit("too_few_fields"))
        .when(n > fields, F.lit("too_many_fields"))
        .when(~id_ok, F.lit("bad_id"))
    )

