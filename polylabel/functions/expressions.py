"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they stay inside
the JVM and whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature dimension used by the hashing trick: 2^20 buckets.
DEFAULT_NUM_BUCKETS = 1 << 20

# Splitter for grouped cast lines: a run of two or more white-space characters,
# or a run of tabs (Java regular expression, as the original converter used).
CAST_FIELD_SEPARATOR = r"(\s\s+)|\t+"

# Splitter for keyword and genre pair lines: a run of one or more tabs.
PAIR_FIELD_SEPARATOR = r"\t+"

# Splitter for normalised plot lines "title:::text".
PLOT_FIELD_SEPARATOR = ":::"


def term_bucket(term: Column | str, num_buckets: int = DEFAULT_NUM_BUCKETS) -> Column:
    """Bucket of a term: the Java ``String.hashCode`` fold modulo ``num_buckets``.

    ``h <- (31 * h + c) mod n`` from ``h = 0`` over the UTF-16 code units ``c``
    of the term.  Because ``n`` is a power of two that divides 2^32, this equals
    ``hashCode mod n`` taken as a non-negative number.  A character above U+FFFF
    contributes its two surrogate units, ``31 * (31 * h + hi) + lo``.  The empty
    term hashes to 0.
    """
    if num_buckets <= 0 or num_buckets & (num_buckets - 1):
        raise ValueError("num_buckets must be a positive power of two")
    t = F.col(term) if isinstance(term, str) else term
    n = F.lit(num_buckets).cast("bigint")
    # Code points of the term; split on the empty pattern yields one element
    # per code point (surrogate pairs stay together).
    cps = F.transform(F.split(t, "", -1), lambda ch: F.ascii(ch).cast("bigint"))

    def step(h: Column, cp: Column) -> Column:
        off = cp - F.lit(0x10000)
        hi = F.lit(0xD800) + F.shiftright(off, 10)
        lo = F.lit(0xDC00) + off % 1024
        bmp = (h * 31 + cp) % n
        astral = (h * 961 + hi * 31 + lo) % n
        return F.when(cp < 0x10000, bmp).otherwise(astral)

    return F.aggregate(cps, F.lit(0).cast("bigint"), step).cast("int")


def repeatable_draw(seed: int | str, key: Column) -> Column:
    """Uniform draw in [0, 1) that depends only on ``seed`` and ``key``.

    ``u(seed, key)`` is the first eight hex digits of the MD5 of the UTF-8
    string ``seed || ':' || key``, read as an integer and divided by 2^32.  It
    does not depend on partitioning, row order or on which other rows exist.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def split_fields(line: Column, pattern: str) -> Column:
    """Split ``line`` at every match of ``pattern`` and drop trailing empty fields.

    This is the behaviour of Java's ``String.split(regex)``; Spark's ``split``
    keeps the trailing empty fields, so they are removed here.  A leading
    separator gives an empty first field.
    """
    parts = F.split(line, pattern, -1)
    # Index (1-based) of the last non-empty field; 0 when all are empty.
    last_filled = F.aggregate(
        F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)),
        F.lit(0),
        lambda acc, x: F.greatest(acc, x),
    )
    return F.when(F.element_at(parts, -1) != "", parts).otherwise(F.slice(parts, 1, last_filled))


def undo_double_encoding(text: Column) -> Column:
    """The text that was encoded as UTF-8 twice, or null where ``text`` was not.

    Such a text has characters beyond ASCII, none above U+00FF, and its character
    codes, taken as bytes, are valid UTF-8: ``'CafÃ©'`` gives ``'Café'``, and a
    correct ``'Café'`` null.  One level is undone, not several.
    """
    latin1 = text.rlike(r"[^\x00-\x7F]") & ~text.rlike(r"[^\x00-\xFF]")
    # The guard keeps characters that ISO-8859-1 lacks away from the encoder.
    spelled = F.when(latin1, F.encode(text, "ISO-8859-1")).cast("string")
    return F.when(F.is_valid_utf8(spelled), spelled)


def tokenize(text: Column) -> Column:
    """Split ``text`` at every single space; inner and leading empty tokens stay,
    trailing ones are dropped, so ``'a  b '`` gives ``['a', '', 'b']`` and
    ``' '`` gives ``[]``.  Case, punctuation and Unicode are kept as written.
    """
    trimmed = F.rtrim(text)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def format_rate(count: Column, total: Column, decimals: int = 6) -> Column:
    """``count / total`` printed with exactly ``decimals`` places, rounded half up.

    The ratio is taken in decimal arithmetic so that a tie is decided on the
    exact quotient, not on its binary approximation.  Null when ``total`` is 0.
    """
    q = F.try_divide(count.cast("decimal(20,0)"), total.cast("decimal(20,0)"))
    return F.round(q, decimals).cast(f"decimal(38,{decimals})").cast("string")


def safe_rate(count: Column, total: Column) -> Column:
    """``count / total`` as a double, null when ``total`` is 0 or null."""
    return F.try_divide(count.cast("double"), total.cast("double"))
