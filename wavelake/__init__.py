"""wavelake: Spark jobs for ingesting sensor measurements and finding rare signals in them.

The worked example is a gravitational-wave search: a measurement fact table with three
dimensions, delimited text landed by table imports, a message topic carrying the same
measurements as comma and U+0001 records, Avro and regex-encoded readings, and a
wide-column cell store.  Every operator is a function from DataFrames to DataFrames;
streaming jobs are Structured Streaming queries whose sinks are replay safe.

Subpackages
-----------
functions   column-expression helpers (text coercion, wave predicate, hashing, time)
operators   DataFrame operators (star join and flag, keyed merges, cells, decoders,
            sketches, message statistics)
sources     batch sources and sinks (range-split imports, landed text, catalog tables,
            exports, key-clustered layout)
streaming   topic sources, replay-safe keyed and cell sinks, per-batch metrics
plans       the named jobs, each a function of (spark, root) that reads the tables under
            ``root`` and returns its result DataFrame
"""

__all__ = ["schemas", "session"]
