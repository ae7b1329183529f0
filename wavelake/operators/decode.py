"""Decoding jobs: message envelopes to typed rows.

Every decoder keeps the envelope's position columns and ``ts`` and reports a failed
message in a ``_error`` column (NULL when the message decoded), so one pass splits good
rows from quarantined ones.  All decoding is built from column expressions (``split``,
``regexp_replace``, guarded casts) evaluated in the JVM, with no per-row Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavelake.functions.coerce import charset_text, jvm_boolean, parse_text, utf8_text
from wavelake.operators.keyed import SEQ, UNSET
from wavelake.operators.messages import has_header, last_header
from wavelake.schemas import STREAM_MEASUREMENTS, TableSpec

ERROR = "_error"
TEXT = "_text"

# Field order of the comma-separated measurement records.
COMMA_LAYOUT = ("measurement_id", "detector_id", "galaxy_id", "astrophysicist_id",
                "measurement_time", "amplitude_1", "amplitude_2", "amplitude_3")
# Field order of the U+0001-separated measurement records.
SOH_LAYOUT = ("measurement_id", "astrophysicist_id", "detector_id", "galaxy_id",
              "measurement_time", "amplitude_1", "amplitude_2", "amplitude_3")
SOH = "\u0001"


def message_text(msgs: DataFrame, name: str = TEXT, charset: str = "UTF-8") -> DataFrame:
    """Add the body decoded as text of ``charset`` (malformed UTF-8 becomes U+FFFD)."""
    return msgs.withColumn(name, charset_text(F.col("body"), charset))


def message_seq(match_pos: Column | None = None) -> Column:
    """Arrival order of a change: message time, partition, offset, then match position."""
    pos = F.lit(0) if match_pos is None else match_pos
    return F.struct(F.col("ts").alias("ts"), F.col("partition").alias("partition"),
                    F.col("offset").alias("offset"), pos.cast("int").alias("match"))


def delimited_measurements(msgs: DataFrame, sep: str = ",", layout=COMMA_LAYOUT,
                           keep_fields: bool = False) -> DataFrame:
    """Split each body on ``sep`` and type its fields by position.

    A message is bad when its body is NULL ('null_body'), it has fewer fields than the
    layout ('short_record'), or an integer field is not signed digits in range or an
    amplitude is not a JVM floating-point number ('bad_value').  Extra fields are
    ignored.  ``keep_fields`` keeps the raw field texts in ``_fields``.
    """
    sep_regex = sep if sep not in r".$|()[]{}^?*+\\" else "\\" + sep
    fields = F.split(utf8_text(F.col("body")), sep_regex, -1)
    n = len(layout)
    typed = {}
    for i, name in enumerate(layout):
        raw = F.get(F.col("_fields"), i)
        dtype = STREAM_MEASUREMENTS[name].dataType
        typed[name] = raw if isinstance(dtype, T.StringType) else parse_text(raw, dtype)
    out = msgs.select(*msgs.columns, fields.alias("_fields"))
    out = out.select(*msgs.columns, "_fields",
                     *[typed[c].alias(c) for c in STREAM_MEASUREMENTS.fieldNames()])
    any_bad = F.lit(False)
    for c in STREAM_MEASUREMENTS.fieldNames():
        any_bad = any_bad | F.col(c).isNull()
    error = (F.when(F.col("body").isNull(), F.lit("null_body"))
             .when(F.size("_fields") < n, F.lit("short_record"))
             .when(any_bad, F.lit("bad_value")))
    out = out.withColumn(ERROR, error)
    if not keep_fields:
        out = out.drop("_fields")
    return out


def measurements_by_topic(msgs: DataFrame, layouts: dict, keep_fields: bool = False) -> DataFrame:
    """Decode several delimited measurement topics in one pass over ``msgs``.

    ``layouts`` maps a topic to its (separator, field order).  Each row's separator and
    field positions are chosen by its topic, so a table holding all topics is read once;
    rows of other topics get ``_error`` 'unknown_topic'.  Rules are those of
    :func:`delimited_measurements`.
    """
    topic_col = F.col("topic")

    def by_topic(values: dict) -> Column:
        expr = None
        for t, v in values.items():
            expr = (F.when(topic_col == F.lit(t), v) if expr is None
                    else expr.when(topic_col == F.lit(t), v))
        return expr

    text = utf8_text(F.col("body"))
    splits = {t: F.split(text, sep if sep not in r".$|()[]{}^?*+\\" else "\\" + sep, -1)
              for t, (sep, _) in layouts.items()}
    out = msgs.select(*msgs.columns, by_topic(splits).alias("_fields"))
    typed = []
    for name in STREAM_MEASUREMENTS.fieldNames():
        dtype = STREAM_MEASUREMENTS[name].dataType
        raw = by_topic({t: F.get(F.col("_fields"), list(layout).index(name)) for t, (_, layout) in layouts.items()})
        typed.append((raw if isinstance(dtype, T.StringType) else parse_text(raw, dtype)).alias(name))
    out = out.select(*msgs.columns, "_fields", *typed)
    any_bad = F.lit(False)
    for c in STREAM_MEASUREMENTS.fieldNames():
        any_bad = any_bad | F.col(c).isNull()
    n = {t: len(layout) for t, (_, layout) in layouts.items()}
    error = (F.when(~topic_col.isin(*layouts), F.lit("unknown_topic"))
             .when(F.col("body").isNull(), F.lit("null_body"))
             .when(F.size("_fields") < by_topic({t: F.lit(k) for t, k in n.items()}), F.lit("short_record"))
             .when(any_bad, F.lit("bad_value")))
    out = out.withColumn(ERROR, error)
    return out if keep_fields else out.drop("_fields")


def csv_measurements(msgs: DataFrame, keep_fields: bool = False) -> DataFrame:
    """Comma records: id, detector, galaxy, astrophysicist, epoch ms, three amplitudes."""
    return delimited_measurements(msgs, ",", COMMA_LAYOUT, keep_fields)


def soh_measurements(msgs: DataFrame, keep_fields: bool = False) -> DataFrame:
    """U+0001 records: id, astrophysicist, detector, galaxy, epoch ms, three amplitudes."""
    return delimited_measurements(msgs, SOH, SOH_LAYOUT, keep_fields)


def split_key_value(msgs: DataFrame, sep: str = SOH, charset: str = "UTF-8") -> DataFrame:
    """Split each body at the first ``sep`` into ``row_key`` and the untouched ``value`` text.

    A NULL body is 'null_body'; a text without the separator is 'no_separator'.
    """
    text = charset_text(F.col("body"), charset)
    pos = F.instr(text, sep)
    return msgs.select(
        *msgs.columns,
        F.when(pos > 0, F.substr(text, F.lit(1), pos - 1)).alias("row_key"),
        F.when(pos > 0, F.substr(text, pos + 1)).alias("value_text"),
        F.when(F.col("body").isNull(), F.lit("null_body"))
        .when(pos == 0, F.lit("no_separator")).alias(ERROR),
    )


def group_numbers(pattern: str) -> dict[str, int]:
    """Number the capturing groups of a Java regular expression by their names.

    Counts opening parentheses outside character classes and ``\\Q..\\E`` quotes,
    skipping escapes and non-capturing constructs (``(?:``, look-arounds, flags).
    """
    names: dict[str, int] = {}
    count = 0
    i, n = 0, len(pattern)
    in_class = 0
    while i < n:
        ch = pattern[i]
        if ch == "\\":
            if pattern.startswith("\\Q", i):
                end = pattern.find("\\E", i + 2)
                i = n if end < 0 else end + 2
                continue
            i += 2
            continue
        if in_class:
            if ch == "[":
                in_class += 1
            elif ch == "]":
                in_class -= 1
            i += 1
            continue
        if ch == "[":
            in_class = 1
            j = i + 1
            if j < n and pattern[j] == "^":
                j += 1
            if j < n and pattern[j] == "]":
                j += 1
            i = j
            continue
        if ch == "(":
            if pattern.startswith("(?<", i) and i + 3 < n and pattern[i + 3] not in "=!":
                end = pattern.index(">", i + 3)
                count += 1
                names[pattern[i + 3:end]] = count
                i = end + 1
                continue
            if pattern.startswith("(?", i):
                i += 2
                continue
            count += 1
        i += 1
    return names


_GROUP_END, _MATCH_EDGE = "\u0001", "\u0002"


def matched_groups(text: Column, pattern: str, groups: list[int]) -> Column:
    """An array for every match of ``pattern``, holding the texts of its ``groups``.

    One pass rewrites the text so that marks delimit matches and groups, and is then split.
    A text that holds such a mark itself is searched once for each group instead.
    """
    marked = F.regexp_replace(text, F.lit(pattern), F.lit(_MATCH_EDGE + _GROUP_END.join(f"${g}" for g in groups) + _MATCH_EDGE))
    matches = F.filter(F.split(marked, _MATCH_EDGE, -1), lambda _, i: i % 2 == 1)
    by_group = F.arrays_zip(*[F.regexp_extract_all(text, F.lit(pattern), F.lit(g)).alias(f"g{i}") for i, g in enumerate(groups)])
    one_by_one = F.transform(by_group, lambda m: F.array(*[m[f"g{i}"] for i in range(len(groups))]))
    has_mark = F.contains(text, F.lit(_GROUP_END)) | F.contains(text, F.lit(_MATCH_EDGE))
    return F.when(has_mark, one_by_one).otherwise(F.transform(matches, lambda m: F.split(m, _GROUP_END, -1)))


@dataclass(frozen=True)
class RegexSpec:
    """How a named-group pattern fills a keyed table.

    ``groups`` maps a table column to the name of the group that fills it (a column
    whose own name is a group needs no entry).  ``skip_missing`` leaves a column without
    a group unset instead of failing; ``skip_bad`` leaves an unparsable value unset and
    keeps the record instead of failing the message.
    """

    pattern: str
    table: TableSpec
    groups: dict | None = None
    skip_missing: bool = False
    skip_bad: bool = True


def regex_rows(msgs: DataFrame, spec: RegexSpec) -> DataFrame:
    """One change per non-overlapping match of the pattern in each body, left to right.

    The matches are exploded with their position (see :func:`matched_groups`).  Values are
    typed per column; bad values are listed in ``_unset`` (or reported in ``_error``
    when ``skip_bad`` is off).  Unmatched and NULL bodies yield no row; see
    :func:`unmatched_messages` for the rejects.
    """
    numbers = group_numbers(spec.pattern)
    mapping = dict(spec.groups or {})
    columns = {}
    missing = []
    for c in spec.table.columns:
        group = mapping.get(c, c)
        if group in numbers:
            columns[c] = numbers[group]
        else:
            missing.append(c)
    if missing and not spec.skip_missing:
        raise ValueError(f"pattern has no group for column(s) {', '.join(missing)}")
    text = utf8_text(F.col("body"))
    keep = msgs.columns
    exploded = msgs.select(*keep, F.posexplode(matched_groups(text, spec.pattern, list(columns.values()))).alias("_pos", "_g"))
    place = {c: i for i, c in enumerate(columns)}
    typed, bad = [], []
    for c in spec.table.columns:
        dtype = spec.table.type_of(c)
        if c in columns:
            raw = F.get("_g", F.lit(place[c]))
            value = jvm_boolean(raw) if isinstance(dtype, T.BooleanType) else parse_text(raw, dtype)
            typed.append(value.alias(c))
            bad.append(F.when(value.isNull(), F.lit(c)))
        else:
            typed.append(F.lit(None).cast(dtype).alias(c))
            bad.append(F.lit(c))
    missing_set = set(missing)
    unset = F.array_compact(F.array(*bad))
    out = exploded.select(*keep, "_pos", *typed, unset.alias(UNSET))
    if not spec.skip_bad:
        bad_values = F.filter(F.col(UNSET), lambda x: ~x.isin(*missing_set) if missing_set else F.lit(True))
        out = out.withColumn(ERROR, F.when(F.size(bad_values) > 0, F.lit("bad_value")))
    else:
        out = out.withColumn(ERROR, F.lit(None).cast("string"))
    keys_unset = F.lit(False)
    for k in spec.table.keys:
        keys_unset = keys_unset | F.array_contains(F.col(UNSET), F.lit(k))
    out = out.withColumn(ERROR, F.when(keys_unset, F.lit("bad_key")).otherwise(F.col(ERROR)))
    return out.withColumn(SEQ, message_seq(F.col("_pos")))


def unmatched_messages(msgs: DataFrame, pattern: str) -> DataFrame:
    """Messages whose body is NULL or holds no match of ``pattern`` (the rejects table)."""
    text = utf8_text(F.col("body"))
    return msgs.where(F.col("body").isNull() | ~text.rlike(pattern)).withColumn(ERROR, F.lit("no_match"))


def header_keyed_rows(msgs: DataFrame, key_header: str = "key", key_col: str = "key",
                      payload_col: str = "payload") -> DataFrame:
    """Key from the last header named exactly ``key_header`` (UTF-8 text), body as payload.

    A message without that header is 'missing_key'; one with a NULL body 'null_body'.
    An empty header value is a valid key.
    """
    value = last_header(key_header)
    return msgs.select(
        *[c for c in msgs.columns if c not in (key_col, payload_col)],
        utf8_text(value).alias(key_col),
        F.col("body").alias(payload_col),
        F.when(~has_header(key_header), F.lit("missing_key"))
        .when(F.col("body").isNull(), F.lit("null_body")).alias(ERROR),
        message_seq().alias(SEQ),
    )


def payload_rows(msgs: DataFrame, payload_col: str = "payload") -> DataFrame:
    """The body as one binary column; headers and message keys are dropped."""
    return msgs.select(
        *[c for c in msgs.columns if c != payload_col],
        F.col("body").alias(payload_col),
        F.when(F.col("body").isNull(), F.lit("null_body")).alias(ERROR),
        message_seq().alias(SEQ),
    )
