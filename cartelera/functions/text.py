"""String column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's \s sees it: ASCII controls and space plus the
# Unicode space separators. Java's \s alone misses the Unicode ones.
WS_CLASS = (
    "\\t\\n\\x0B\\f\\r \\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{FEFF}"
)

# Accented vowels folded to plain ones (lower case input).
ACCENTED = "áéíóúü"
PLAIN = "aeiouu"


def utrim(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, f"^[{WS_CLASS}]+|[{WS_CLASS}]+$", "")


def blank_to_null(c: Column) -> Column:
    """Trim, and turn an empty result into NULL."""
    t = utrim(c)
    return F.when(F.length(t) > 0, t)


def has_visible(c: Column) -> Column:
    """True when the text holds a character that is not white space."""
    return c.rlike(f"[^{WS_CLASS}]")


def fold(c: Column) -> Column:
    """Lower-case and remove the accents of Spanish vowels."""
    return F.translate(F.lower(c), ACCENTED, PLAIN)


def cut(c: Column, n: int) -> Column:
    """First ``n`` characters (code points)."""
    return F.substring(c, 1, n)
