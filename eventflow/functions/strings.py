"""String columns with the semantics of the JVM string APIs event jobs were written against.

* ``java_split`` follows ``String.split(regex)``: inner empty pieces are kept,
  trailing empty pieces are dropped, and a string without a separator is one piece.
* ``utf16_length`` and ``java_string_hash`` count UTF-16 code units, so a character
  outside the Basic Multilingual Plane counts twice.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import col_of

# Supplementary (non-BMP) code points, which take two UTF-16 code units.
_SUPPLEMENTARY = "[\\x{10000}-\\x{10FFFF}]"


def java_split(s: str | Column, separator_class: str) -> Column:
    """Split on a one-character regex class (``"[?]"``, ``"[ ,]"``) like ``String.split``."""
    c = col_of(s)
    stripped = F.regexp_replace(c, f"{separator_class}+\\z", "")
    has_sep = F.regexp_like(c, F.lit(separator_class))
    return (
        F.when(c.isNull(), F.lit(None))
        .when(has_sep & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator_class, -1))
    )


def utf16_length(s: str | Column) -> Column:
    c = col_of(s)
    return (F.length(c) + F.length(F.regexp_replace(c, f"[^{_SUPPLEMENTARY[1:-1]}]", ""))).cast("int")


def is_long_text(s: str | Column) -> Column:
    """True when ``s`` is an optional ``-`` and decimal digits that fit in ``bigint``."""
    c = col_of(s)
    return F.regexp_like(c, F.lit(r"\A-?[0-9]+\z")) & c.try_cast("long").isNotNull()


# SQL body of the 32-bit string hash: h = sum(c_i * 31^(n-1-i)) over UTF-16 code
# units c_i, modulo 2^32, read as a signed int. The string is taken one code point at
# a time (linear in its length); a code point above U+FFFF contributes its two
# surrogate units 0xD800 + (cp - 0x10000) >> 10 and 0xDC00 + (cp - 0x10000) & 0x3FF.
JAVA_STRING_HASH_SQL = """
CASE WHEN s IS NULL THEN NULL ELSE (
  SELECT CAST(IF(h >= 2147483648, h - 4294967296, h) AS INT)
  FROM (SELECT aggregate(
          transform(regexp_extract_all(s, '(?s).', 0), c -> CAST(ascii(c) AS BIGINT)),
          CAST(0 AS BIGINT),
          (acc, cp) -> IF(cp < 65536,
                          pmod(acc * 31 + cp, 4294967296),
                          pmod(pmod(acc * 31 + 55296 + shiftright(cp - 65536, 10), 4294967296) * 31
                               + 56320 + ((cp - 65536) & 1023), 4294967296))
        ) AS h)
) END
"""


def java_string_hash(s: str | Column) -> Column:
    """The JVM ``String.hashCode`` of a string column, as a native expression."""
    c = col_of(s)
    cps = F.transform(F.regexp_extract_all(c, F.lit("(?s)."), 0), lambda ch: F.ascii(ch).cast("long"))
    m = F.lit(4294967296)

    def step(acc, cp):
        hi = F.lit(55296) + F.shiftright(cp - 65536, 10)
        lo = F.lit(56320) + (cp - 65536).bitwiseAND(1023)
        return F.when(cp < 65536, F.pmod(acc * 31 + cp, m)).otherwise(F.pmod(F.pmod(acc * 31 + hi, m) * 31 + lo, m))

    h = F.aggregate(cps, F.lit(0).cast("long"), step)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.when(h >= 2147483648, h - 4294967296).otherwise(h).cast("int"))


def register_string_hash(spark: SparkSession, name: str = "java_string_hash") -> str:
    """Register the hash as a SQL function (inlined by the analyzer, no Python)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {JAVA_STRING_HASH_SQL}")
    return name
