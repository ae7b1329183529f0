"""Avro readings: choose each message's writer schema, decode the datum, conform to a table.

Messages carry one bare binary Avro datum each (no container file), and each may name its
writer schema: a URL header resolved through the caller's registry table (never
fetched), else a literal schema header, else a configured default.  Schema choice is a
column expression plus a broadcast join with the (small, size-checked) registry.

Decoding runs in an Arrow-batched UDF, since this Spark build has no Avro expression.
A keyed table takes a record's flat fields; enums, nested records, arrays and maps are read
too, so that they never make a message bad.  Parsed schemas are cached per worker.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake.operators.decode import ERROR, message_seq
from wavelake.operators.joins import broadcast_if_small
from wavelake.operators.keyed import SEQ, UNSET
from wavelake.operators.messages import has_header, last_header
from wavelake.functions.coerce import utf8_text
from wavelake.operators import avro_datum
from wavelake.operators.avro_datum import (
    _ACCEPTS, AvroDatumError, AvroSchemaError, _wire_type, conform, parse_schema, read_datum,
)
from wavelake.schemas import TableSpec

# Header names that carry a message's writer schema, by URL or literally.
URL_HEADER = "flume.avro.schema.url"
LITERAL_HEADER = "flume.avro.schema.literal"

def _conform(spec: TableSpec, record: dict, key_types: dict) -> tuple[dict, list]:
    """Map record fields to the columns of ``spec``; raises TypeError on a mismatch."""
    return conform(spec.columns, {c: spec.type_of(c) for c in spec.columns}, spec.keys, record, key_types)


def _decoder_schema(spec: TableSpec) -> T.StructType:
    fields = [T.StructField("reason", T.StringType())]
    fields += [T.StructField(c, _wire_type(spec.type_of(c))) for c in spec.columns]
    fields.append(T.StructField("unset", T.StringType()))
    return T.StructType(fields)


_ARROW = {T.LongType: "int64", T.DoubleType: "float64", T.StringType: "string",
          T.BinaryType: "binary", T.BooleanType: "bool"}


def _decode_udf(spec: TableSpec, key_types: dict):
    """An Arrow UDF decoding (body, schema_text) into the decoder struct.

    Its closure holds only plain values and PySpark types, and the worker-side reader is
    pickled by value, so executors need no copy of this package.
    """
    cloudpickle.register_pickle_by_value(avro_datum)
    out_schema = _decoder_schema(spec)
    arrow_types = [getattr(pa, _ARROW[type(f.dataType)])() if _ARROW[type(f.dataType)] != "bool" else pa.bool_()
                   for f in out_schema.fields]
    columns_, keys_ = list(spec.columns), tuple(spec.keys)
    types_ = {c: spec.type_of(c) for c in columns_}
    key_types = {k: set(v) for k, v in key_types.items()}

    @F.arrow_udf(out_schema)
    def decode(body: pa.Array, schema_text: pa.Array) -> pa.Array:
        columns = {f: [] for f in out_schema.fieldNames()}
        for buf, text in zip(body.to_pylist(), schema_text.to_pylist()):
            row = {"reason": None, "unset": None}
            try:
                if text is None:
                    raise AvroSchemaError("no schema")
                schema = parse_schema(text)
                if buf is None:
                    raise AvroDatumError("null body")
                record = read_datum(schema, bytes(buf))
                values, unset = conform(columns_, types_, keys_, record, key_types)
                row.update(values)
                row["unset"] = ",".join(unset)
            except AvroSchemaError:
                row["reason"] = "unknown_schema"
            except AvroDatumError:
                row["reason"] = "bad_datum"
            except TypeError:
                row["reason"] = "type_mismatch"
            for name in columns:
                columns[name].append(row.get(name))
        arrays = [pa.array(columns[name], type=t) for name, t in zip(out_schema.fieldNames(), arrow_types)]
        return pa.StructArray.from_arrays(arrays, names=out_schema.fieldNames())

    # Marked non-deterministic so the optimizer evaluates it once per row instead of
    # copying the call into each filter and projection that reads its fields.
    return decode.asNondeterministic()


def schema_choice(msgs: DataFrame, registry: DataFrame, default_url: str | None) -> DataFrame:
    """Add ``schema_source`` ('url', 'literal', 'default'), ``schema_url`` and ``schema_text``.

    The URL is the last URL header's value; a literal comes from the last literal header;
    otherwise ``default_url``.  URLs resolve only through ``registry`` (schema_url,
    schema_text), joined as a broadcast when small; ``known`` tells whether it resolved.
    """
    source = (F.when(has_header(URL_HEADER), F.lit("url"))
              .when(has_header(LITERAL_HEADER), F.lit("literal"))
              .otherwise(F.lit("default")))
    url = (F.when(source == "url", utf8_text(last_header(URL_HEADER)))
           .when(source == "default", F.lit(default_url)))
    literal = F.when(source == "literal", utf8_text(last_header(LITERAL_HEADER)))
    chosen = msgs.select(*msgs.columns, source.alias("schema_source"), url.alias("schema_url"),
                         literal.alias("_literal"))
    reg = registry.select(F.col("schema_url").alias("_reg_url"), F.col("schema_text").alias("_reg_text"))
    joined = chosen.join(broadcast_if_small(reg), F.col("schema_url") == F.col("_reg_url"), "left")
    return (joined
            .withColumn("known", F.col("schema_url").isNull() | F.col("_reg_url").isNotNull())
            .withColumn("schema_text", F.coalesce(F.col("_literal"), F.col("_reg_text")))
            .drop("_literal", "_reg_url", "_reg_text"))


def avro_rows(msgs: DataFrame, registry: DataFrame, spec: TableSpec, default_url: str | None = None,
              key_types: dict | None = None) -> DataFrame:
    """Decode each message's Avro datum into a change for the keyed table ``spec``.

    Record fields fill same-named columns; extra fields are ignored; an absent field is
    listed in ``_unset``; a null sets NULL.  ``key_types`` restricts the Avro types a
    column accepts (for example the key must be a ``long``).  A bad message has
    ``_error`` 'unknown_schema', 'bad_datum' (not exactly one datum) or 'type_mismatch'.
    """
    key_types = key_types or {k: _ACCEPTS.get(type(spec.type_of(k)), set()) for k in spec.keys}
    chosen = schema_choice(msgs, registry, default_url)
    decode = _decode_udf(spec, key_types)
    decoded = chosen.withColumn("_d", decode(F.col("body"), F.col("schema_text")))
    reason = F.when(~F.col("known") | F.col("schema_text").isNull(), F.lit("unknown_schema")).otherwise(F.col("_d.reason"))
    cols = [F.col(f"_d.{c}").cast(spec.type_of(c)).alias(c) if not isinstance(spec.type_of(c), T.TimestampType)
            else F.timestamp_micros(F.col(f"_d.{c}")).alias(c) for c in spec.columns]
    return decoded.select(*msgs.columns, "schema_source", "schema_url", *cols,
                          F.when(F.col("_d.unset") != "", F.split(F.col("_d.unset"), ","))
                          .otherwise(F.array().cast("array<string>")).alias(UNSET), reason.alias(ERROR),
                          message_seq().alias(SEQ))
