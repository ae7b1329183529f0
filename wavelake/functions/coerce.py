"""Text-to-type coercion as column expressions.

Spark's own casts are laxer than the JVM parsers that the senders and sinks use
(``try_cast(' 1 ' as int)`` is 1, ``try_cast('inf' as double)`` is Infinity), so each
rule guards the text with a pattern of the accepted grammar before casting.  All of it
stays in the JVM: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Integer text as the JVM integer parsers take it: an optional sign and ASCII digits.
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"
# Integer text allowing spaces around it (lenient landed text).
SPACED_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
# Plain decimal notation, spaces around it allowed (lenient landed text).
SPACED_DECIMAL = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
# What the JVM floating-point parser accepts after trimming control characters and spaces:
# NaN, Infinity, decimal and hexadecimal significands with exponents, and an optional
# f/F/d/D suffix on numbers.
JVM_FLOAT = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|"
    r"(0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))$"
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def jvm_trim(text: Column) -> Column:
    """Strip leading and trailing characters at or below U+0020, as the JVM does."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def strict_integer(text: Column, dtype: T.DataType) -> Column:
    """Signed ASCII digits within the range of ``dtype``, else NULL."""
    return F.when(text.rlike(STRICT_INTEGER), text.try_cast(dtype))


def lenient_integer(text: Column, dtype: T.DataType) -> Column:
    """Like :func:`strict_integer` but allowing spaces around the digits."""
    return F.when(text.rlike(SPACED_INTEGER), F.trim(text).try_cast(dtype))


def lenient_decimal(text: Column, dtype: T.DecimalType) -> Column:
    """A plain decimal number rounded half up to the scale of ``dtype``, else NULL."""
    return F.when(text.rlike(SPACED_DECIMAL), F.trim(text).try_cast(dtype))


def jvm_double(text: Column, dtype: T.DataType = T.DoubleType()) -> Column:
    """A floating-point value as the JVM parser reads it, else NULL."""
    trimmed = jvm_trim(text)
    return F.when(trimmed.rlike(JVM_FLOAT),
                  F.regexp_replace(trimmed, "[fFdD]$", "").try_cast(dtype))


def jvm_boolean(text: Column) -> Column:
    """True for 'true' in any case; anything else, NULL included, is false."""
    return F.coalesce(F.lower(text) == F.lit("true"), F.lit(False))


def utf8_text(body: Column) -> Column:
    """Decode bytes as UTF-8, turning malformed sequences into U+FFFD."""
    return F.make_valid_utf8(body.cast("string"))


#: Character sets that text can be decoded from, by their usual names.
CHARSETS = ("UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16", "UTF-16BE", "UTF-16LE", "UTF-32")


def charset_name(name: str) -> str:
    """The usual spelling of a character set's name; one that is not supported raises ValueError."""
    found = next((c for c in CHARSETS if c.lower() == str(name).strip().lower()), None)
    if found is None:
        raise ValueError(f"unknown charset {name!r}; supported are {', '.join(CHARSETS)}")
    return found


def charset_text(body: Column, charset: str = "UTF-8") -> Column:
    """Decode bytes as text of ``charset``.

    Malformed UTF-8 becomes U+FFFD.  ISO-8859-1 has no malformed bytes; in the other
    character sets they fail the job.
    """
    name = charset_name(charset)
    return utf8_text(body) if name == "UTF-8" else F.decode(body, name)


def parse_text(text: Column, dtype: T.DataType) -> Column:
    """Convert text to one of the table column types, NULL where it is not valid.

    Integers are signed digits in range; floats follow the JVM grammar; booleans are
    'true' in any case; binary is the UTF-8 bytes of the text; timestamps are epoch
    microseconds.
    """
    if isinstance(dtype, _INTEGRAL):
        return strict_integer(text, dtype)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return jvm_double(text, dtype)
    if isinstance(dtype, T.BooleanType):
        return F.when(text.isNotNull(), jvm_boolean(text))
    if isinstance(dtype, T.BinaryType):
        return F.encode(text, "UTF-8")
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(strict_integer(text, T.LongType()))
    if isinstance(dtype, T.DecimalType):
        return lenient_decimal(text, dtype)
    raise TypeError(f"no text coercion for {dtype.simpleString()}")


def coerce_columns(df, spec, text_columns: dict | None = None):
    """Type text columns into ``spec``'s column types (NULL where a value is not valid).

    ``text_columns`` maps a table column to the text column holding it (default: the
    same name); table columns without text become typed NULLs.
    """
    text_columns = text_columns or {}
    out = []
    for f in spec.schema.fields:
        source = text_columns.get(f.name, f.name)
        if source in df.columns:
            out.append(parse_text(F.col(source), f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)
