"""Expressions that judge and split landed text lines.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and digits: an integer field.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
BLANKS = " \t"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (a CRLF file split on ``\\n``)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(text: Column) -> Column:
    """True for an empty line or one holding only spaces and tabs."""
    return F.btrim(text, F.lit(BLANKS)) == F.lit("")


def field_count(text: Column) -> Column:
    """Number of comma-separated fields: commas + 1."""
    return F.size(split_fields(text))


def split_fields(text: Column) -> Column:
    """All comma-separated fields, trailing empty ones included."""
    return F.split(text, ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, trimmed of spaces and tabs; null when missing."""
    return F.btrim(F.try_element_at(fields, F.lit(position)), F.lit(BLANKS))


def missing_to_null(value: Column, question_mark: bool = True) -> Column:
    """Empty fields (and ``?`` where it marks a missing value) become null."""
    missing = [""] + (["?"] if question_mark else [])
    return F.when(value.isin(*missing), F.lit(None).cast("string")).otherwise(value)


def fits_integer(value: Column) -> Column:
    """Null, or an optional sign and digits within the 32-bit range."""
    return value.isNull() | (value.rlike(INTEGER_PATTERN) & value.try_cast("int").isNotNull())


def fits_decimal(value: Column) -> Column:
    """Null, or a plain decimal number."""
    return value.isNull() | value.rlike(DECIMAL_PATTERN)


def typed(value: Column, kind: str) -> Column:
    """Cast a cleaned field to its declared kind; invalid text becomes null."""
    if kind == "int":
        return value.try_cast("int")
    if kind == "double":
        return value.try_cast("double")
    return value


def fits(value: Column, kind: str) -> Column:
    """True when a cleaned field is null or fits its declared kind."""
    if kind == "int":
        return fits_integer(value)
    if kind == "double":
        return fits_decimal(value)
    return F.lit(True)


def _at_most(bound: str) -> str:
    """Regex for digit strings of the same length as ``bound`` that do not exceed it."""
    alts = []
    for i, d in enumerate(bound):
        digit = int(d)
        rest = len(bound) - i - 1
        if digit > 0:
            lower = "[0-%d]" % (digit - 1) if digit > 1 else "0"
            alts.append(bound[:i] + lower + ("[0-9]{%d}" % rest if rest else ""))
    alts.append(bound)
    return "|".join(alts)


def integer_field_pattern(bits: int = 32) -> str:
    """Regex of an integer within the signed range of ``bits`` bits, leading zeros allowed."""
    top = str(2 ** (bits - 1) - 1)
    bottom = str(2 ** (bits - 1))
    short = "[0-9]{1,%d}" % (len(top) - 1)
    return "(?:\\+?0*(?:%s|%s)|-0*(?:%s|%s))" % (short, _at_most(top), short, _at_most(bottom))


# Field patterns of the whole-line check, by declared kind.  A field may be
# surrounded by spaces and tabs, and may be missing (empty, or ``?`` where that
# marks a missing value).
# Quantifiers are possessive where a field is always followed by a comma or
# the end of the line, so a failing line is rejected without backtracking.
_PAD = "[ \\t]*+"
_NUMBERS = {
    "int": integer_field_pattern(),
    "double": "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)",
}


def _field_pattern(kind: str, question_mark: bool) -> str:
    if kind == "string":
        return "[^,]*+"
    missing = "\\?|" if question_mark else ""
    return _PAD + "(?:" + missing + _NUMBERS[kind] + ")?" + _PAD


def _loose_field_pattern(kind: str, question_mark: bool) -> str:
    if kind == "string":
        return "[^,]*+"
    missing = "\\?|" if question_mark else ""
    number = "[+-]?[0-9]++" if kind == "int" else _NUMBERS[kind]
    return _PAD + "(?:" + missing + number + ")?" + _PAD


def line_fits(text: Column, kinds: list[str], question_mark: bool = True) -> Column:
    """True when every field of the line fits its kind (and the field count matches).

    A cheap pattern without the 32-bit bound runs on every line; the exact
    pattern runs only on lines holding a run of ten or more digits, the only
    ones that can hold an integer out of range.
    """
    loose = "^" + ",".join(_loose_field_pattern(k, question_mark) for k in kinds) + "\\z"
    exact = line_pattern(kinds, question_mark)
    return text.rlike(loose) & (~text.rlike("[0-9]{10}") | text.rlike(exact))


def line_pattern(kinds: list[str], question_mark: bool = True) -> str:
    """One regex that a line matches exactly when every field fits its kind.

    Checking a whole line with one compiled pattern keeps the judging of a
    wide line a single expression instead of one per field.
    """
    return "^" + ",".join(_field_pattern(k, question_mark) for k in kinds) + "\\z"
