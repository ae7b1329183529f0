"""Reading single binary Avro datums on Python workers.

Only the standard library and PySpark's type classes are used, and the module is shipped
with the UDF that calls it, so executors need nothing installed beyond PySpark.  It reads
every Avro type; a keyed table takes the flat fields and passes over the others.
"""

from __future__ import annotations

import json
import struct

from pyspark.sql import types as T

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}
_SCHEMAS: dict = {}
#: Items that one block may hold; items can take no bytes at all, so a bad count would never end.
MOST_ITEMS = 10_000_000


class AvroSchemaError(ValueError):
    """The schema is not a valid record schema."""


class AvroDatumError(ValueError):
    """The bytes are not exactly one datum of the schema."""


def _field_type(t, names: dict):
    """A type as (kind, detail), a list of these for a union, or a primitive's name.

    ``names`` holds the named types met so far, which later ones may refer to.
    """
    if isinstance(t, str):
        if t in _PRIMITIVES:
            return t
        if t in names:
            return names[t]
        raise AvroSchemaError(f"unknown type {t}")
    if isinstance(t, list):
        return [_field_type(b, names) for b in t]
    if not isinstance(t, dict):
        raise AvroSchemaError(f"not a type: {t!r}")
    kind = t.get("type")
    if kind in _PRIMITIVES:
        return kind if "logicalType" not in t else (kind, t["logicalType"])
    if kind in ("array", "map"):
        return kind, _field_type(t["items" if kind == "array" else "values"], names)
    if kind not in ("enum", "fixed", "record"):
        return _field_type(kind, names)
    detail = [] if kind == "record" else t["symbols"] if kind == "enum" else int(t["size"])
    space = t.get("namespace")
    names[t["name"]] = names[f"{space}.{t['name']}" if space else t["name"]] = kind, detail
    if kind == "record":
        detail += [(f["name"], _field_type(f["type"], names)) for f in t["fields"]]  # its fields may refer to it
    return kind, detail


def parse_schema(text: str) -> tuple:
    """Parse a record schema into ((name, type), ...); raises AvroSchemaError.

    Parsed schemas are kept per worker process, so each distinct schema text is parsed
    once per worker.
    """
    if text in _SCHEMAS:
        return _SCHEMAS[text]
    try:
        doc = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise AvroSchemaError(str(exc)) from exc
    if not isinstance(doc, dict) or doc.get("type") != "record" or not isinstance(doc.get("fields"), list):
        raise AvroSchemaError("not a record schema")
    try:
        parsed = tuple(_field_type(doc, {})[1])
    except RecursionError as exc:
        raise AvroSchemaError("nested too deeply") from exc
    except (KeyError, TypeError, ValueError) as exc:
        if isinstance(exc, AvroSchemaError):
            raise
        raise AvroSchemaError("a field lacks its name or type") from exc
    if len(_SCHEMAS) < 256:
        _SCHEMAS[text] = parsed
    return parsed


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift, acc = 0, 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise AvroDatumError("truncated varint")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    if acc >> 64:
        raise AvroDatumError("varint beyond 64 bits")
    return (acc >> 1) ^ -(acc & 1), pos


def _read_items(buf: bytes, pos: int, kind: str, item) -> tuple[object, int]:
    """Read the blocks of an array or a map; a block of no items ends it."""
    out = []
    while True:
        count, pos = _read_long(buf, pos)
        if count < 0:  # the block's size in bytes follows
            count, (_, pos) = -count, _read_long(buf, pos)
        if not count:
            return (dict(out) if kind == "map" else out), pos
        if count > MOST_ITEMS:
            raise AvroDatumError("too many items")
        for _ in range(count):
            key = None
            if kind == "map":
                key, _, pos = _read(buf, pos, "string")
            value, _, pos = _read(buf, pos, item)
            out.append((key, value) if kind == "map" else value)


def _read(buf: bytes, pos: int, t) -> tuple[object, str, int]:
    """Read one value of type ``t``; returns (value, branch type, next position)."""
    if isinstance(t, list):
        idx, pos = _read_long(buf, pos)
        if not 0 <= idx < len(t):
            raise AvroDatumError("bad union index")
        return _read(buf, pos, t[idx])
    base = t[0] if isinstance(t, tuple) else t
    if base == "null":
        return None, t, pos
    if base == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise AvroDatumError("bad boolean")
        return buf[pos] == 1, t, pos + 1
    if base in ("int", "long"):
        v, pos = _read_long(buf, pos)
        if base == "int" and not -2 ** 31 <= v < 2 ** 31:
            raise AvroDatumError("int out of range")
        return v, t, pos
    if base in ("float", "double"):
        size = 4 if base == "float" else 8
        if pos + size > len(buf):
            raise AvroDatumError("truncated number")
        return struct.unpack("<f" if size == 4 else "<d", buf[pos:pos + size])[0], t, pos + size
    if base == "record":
        out = {}
        for name, field in t[1]:
            out[name], _, pos = _read(buf, pos, field)
        return out, t, pos
    if base == "enum":
        idx, pos = _read_long(buf, pos)
        if not 0 <= idx < len(t[1]):
            raise AvroDatumError("bad enum index")
        return t[1][idx], t, pos
    if base in ("array", "map"):
        value, pos = _read_items(buf, pos, base, t[1])
        return value, t, pos
    n, pos = (t[1], pos) if base == "fixed" else _read_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise AvroDatumError("truncated bytes")
    raw = bytes(buf[pos:pos + n])
    return (raw.decode("utf-8", "replace") if base == "string" else raw), t, pos + n


def read_datum(schema: tuple, buf: bytes) -> dict:
    """Decode exactly one record datum; returns {field: (value, branch type)}."""
    pos, out = 0, {}
    for name, t in schema:
        try:
            value, branch, pos = _read(buf, pos, t)
        except RecursionError as exc:
            raise AvroDatumError("nested too deeply") from exc
        out[name] = (value, branch)
    if pos != len(buf):
        raise AvroDatumError("trailing bytes")
    return out


_RANGES = {T.ByteType: (-128, 127), T.ShortType: (-32768, 32767),
           T.IntegerType: (-2 ** 31, 2 ** 31 - 1), T.LongType: (-2 ** 63, 2 ** 63 - 1)}
_ACCEPTS = {
    T.ByteType: {"int", "long"}, T.ShortType: {"int", "long"}, T.IntegerType: {"int", "long"},
    T.LongType: {"long"}, T.FloatType: {"float"}, T.DoubleType: {"double", "float"},
    T.BooleanType: {"boolean"}, T.BinaryType: {"bytes", "fixed"}, T.TimestampType: {"long"},
}


def _wire_type(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.TimestampType)):
        return T.LongType()
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    return dtype


def _as_text(value) -> str:
    """A value in a text column: bytes as UTF-8, booleans in lower case, nested values as JSON."""
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    if isinstance(value, (dict, list)):
        return json.dumps(value, ensure_ascii=False, default=_as_text)
    return str(value).lower() if isinstance(value, bool) else str(value)


def conform(columns: list, types: dict, keys: tuple, record: dict, key_types: dict) -> tuple[dict, list]:
    """Map record fields to table columns; raises TypeError on a type mismatch."""
    values, unset = {}, []
    for c in columns:
        if c not in record:
            if c in keys:
                raise TypeError(f"key {c} absent")
            unset.append(c)
            values[c] = None
            continue
        value, branch = record[c]
        base = branch[0] if isinstance(branch, tuple) else branch
        dtype = types[c]
        if c in key_types and base not in key_types[c]:
            raise TypeError(f"key {c} is {base}")
        if value is None:
            if c in keys:
                raise TypeError(f"key {c} is null")
            values[c] = None
            continue
        if isinstance(dtype, T.StringType):
            values[c] = _as_text(value)
            continue
        kind = type(dtype)
        if base not in _ACCEPTS.get(kind, set()):
            raise TypeError(f"{c}: {base} into {dtype.simpleString()}")
        if kind in _RANGES:
            lo, hi = _RANGES[kind]
            if not lo <= value <= hi:
                raise TypeError(f"{c} out of range")
        if isinstance(dtype, T.TimestampType) and isinstance(branch, tuple) and branch[1] == "timestamp-millis":
            value = value * 1000
            if not -2 ** 63 <= value < 2 ** 63:
                raise TypeError(f"{c} out of range")
        values[c] = value
    return values, unset
