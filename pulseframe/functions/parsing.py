"""Column expressions that turn raw CSV text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as uploads write it: optional sign, digits with an optional
# fraction, optional exponent.  Anything else ('nan', 'inf', '-', '1.2.3',
# a Unicode minus, an empty field) is not a reading.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def strip_blanks(text: Column) -> Column:
    """Remove surrounding blanks, tabs and carriage returns."""
    return F.trim(text, F.lit(" \t\n\x0b\f\r"))


def parse_decimal(text: Column) -> Column:
    """Finite double for a well-formed decimal field, else null."""
    cleaned = strip_blanks(text)
    value = F.expr("try_cast(NULL AS double)")
    parsed = cleaned.try_cast("double")
    finite = parsed.isNotNull() & (F.abs(parsed) < F.lit(float("inf")))
    return F.when(cleaned.rlike(DECIMAL_PATTERN) & finite, parsed).otherwise(value)


def second_field(line: Column) -> Column:
    """Text between the first and second comma, or to the end of the line.

    A line without any comma has no second field and gives null.
    """
    return F.when(F.instr(line, ",") > 0, F.substring_index(F.substring_index(line, ",", 2), ",", -1))


def recording_of(file_name: Column) -> Column:
    """A file's recording: its name without the first folder.

    ``ecg/<subject>/<day>_<n>.csv`` and ``abp/<subject>/<day>_<n>.csv`` both
    map to ``<subject>/<day>_<n>.csv``, which pairs the two uploads.
    """
    return F.regexp_replace(file_name, r"^[^/]*/", "")
