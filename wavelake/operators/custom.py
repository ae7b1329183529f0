"""User-supplied decoders, chosen by name and configured with options.

A decoder maps a DataFrame of message envelopes to a DataFrame of changes: any number of
rows per message (zero included), each tagged with its ``operation`` ('insert' or
'upsert').  It is named either by a registered short name or as ``module:function``
(imported on the driver), and receives the options given to the sink.  It should build
its result from column expressions; row-wise logic belongs in an Arrow or pandas UDF
that the decoder applies.
"""

from __future__ import annotations

import importlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelake.operators import decode
from wavelake.schemas import READINGS_SPEC, STREAM_MEASUREMENTS

DecoderFn = Callable[..., DataFrame]
_REGISTRY: dict[str, DecoderFn] = {}


def register(name: str) -> Callable[[DecoderFn], DecoderFn]:
    """Register a decoder under a short name."""
    def wrap(fn: DecoderFn) -> DecoderFn:
        _REGISTRY[name] = fn
        return fn
    return wrap


def resolve(name: str) -> DecoderFn:
    """A decoder by short name or ``module:function``."""
    if name in _REGISTRY:
        return _REGISTRY[name]
    if ":" not in name:
        raise ValueError(f"unknown decoder {name!r}; use a registered name or module:function")
    module, attr = name.split(":", 1)
    return getattr(importlib.import_module(module), attr)


def custom_decoder(msgs: DataFrame, name: str, operation: str = "upsert", **options) -> DataFrame:
    """Apply the decoder ``name`` with ``options``; every change carries ``operation``."""
    op = operation.strip().lower()
    if op not in ("insert", "upsert"):
        raise ValueError(f"operation must be insert or upsert, not {operation!r}")
    out = resolve(name)(msgs, **options)
    if "operation" not in out.columns:
        out = out.withColumn("operation", F.lit(op))
    return out


@register("regex")
def regex_decoder(msgs: DataFrame, pattern: str, groups: dict | None = None, skip_missing: bool = True,
                  skip_bad: bool = True, table=READINGS_SPEC) -> DataFrame:
    """Named-group pattern: one change per match."""
    spec = decode.RegexSpec(pattern, table, groups, skip_missing, skip_bad)
    return decode.regex_rows(msgs, spec).where(F.col(decode.ERROR).isNull())


@register("delimited")
def delimited_decoder(msgs: DataFrame, separator: str = ",", layout=decode.COMMA_LAYOUT) -> DataFrame:
    """Delimited measurement records: one change per good message."""
    out = decode.delimited_measurements(msgs, separator, tuple(layout))
    return out.where(F.col(decode.ERROR).isNull()).select(
        "topic", "partition", "offset", *STREAM_MEASUREMENTS.fieldNames())


@register("keyed")
def keyed_decoder(msgs: DataFrame, key_header: str = "key") -> DataFrame:
    """Header-keyed payloads: one change per message with the key header."""
    out = decode.header_keyed_rows(msgs, key_header)
    return out.where(F.col(decode.ERROR).isNull()).select("topic", "partition", "offset", "key", "payload")
