"""Plain-Python restatements of the decoding rules, used as brute-force references."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pyarrow.parquet as pq

INT_RE = re.compile(r"[+-]?[0-9]+")
FLOAT_RE = re.compile(
    r"[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|"
    r"(0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))")

CSV_ORDER = ["measurement_id", "detector_id", "galaxy_id", "astrophysicist_id",
             "measurement_time", "amplitude_1", "amplitude_2", "amplitude_3"]
SOH_ORDER = ["measurement_id", "astrophysicist_id", "detector_id", "galaxy_id",
             "measurement_time", "amplitude_1", "amplitude_2", "amplitude_3"]
RANGES = {"detector_id": 31, "galaxy_id": 31, "astrophysicist_id": 31, "measurement_time": 63}


def parse_int(text, bits):
    if text is None or not INT_RE.fullmatch(text):
        return None
    v = int(text)
    return v if -(2 ** bits) <= v < 2 ** bits else None


def parse_double(text):
    if text is None:
        return None
    t = text.strip("".join(chr(c) for c in range(0x21)))
    if not FLOAT_RE.fullmatch(t):
        return None
    if t.lower().startswith(("0x", "+0x", "-0x")):
        return float.fromhex(t.rstrip("fFdD"))
    return float(t.rstrip("fFdD"))


def messages(root):
    return pq.read_table(f"{root}/messages.parquet").to_pylist()


def decode_measurement(msg):
    """(reason, row) for a measurement message, following the topic's layout."""
    body = msg["body"]
    if body is None:
        return "null_body", None
    sep, order = ("," , CSV_ORDER) if msg["topic"] == "measures.csv" else ("\x01", SOH_ORDER)
    fields = body.decode("utf-8", "replace").split(sep)
    if len(fields) < 8:
        return "short_record", None
    row = {}
    for name, text in zip(order, fields):
        if name == "measurement_id":
            row[name] = text
        elif name in RANGES:
            row[name] = parse_int(text, RANGES[name])
        else:
            row[name] = parse_double(text)
        if row[name] is None:
            return "bad_value", None
    return None, row


def backfill(root):
    seen, out = set(), []
    for m in messages(root):
        if m["topic"] not in ("measures.csv", "measures.soh"):
            continue
        pos = (m["topic"], m["partition"], m["offset"])
        if pos in seen:
            continue
        seen.add(pos)
        reason, row = decode_measurement(m)
        if reason is None:
            out.append({"topic": m["topic"], "partition": m["partition"], "offset": m["offset"], **row})
    return out

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
LONG_MAX = 2 ** 63 - 1
JAVA_LINE_BREAKS = "\n\r\u0085\u2028\u2029"


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def distinct_positions(msgs):
    seen, out = set(), []
    for m in msgs:
        pos = (m["topic"], m["partition"], m["offset"])
        if pos not in seen:
            seen.add(pos)
            out.append(m)
    return out


def topic_messages(root, *topics):
    return distinct_positions([m for m in messages(root) if m["topic"] in topics])


def order_key(m):
    return (m["ts"], m["partition"], m["offset"])


def epoch_ms(ts):
    return (ts - EPOCH) // dt.timedelta(milliseconds=1)


def decoded(root):
    out = []
    for m in topic_messages(root, "measures.csv", "measures.soh"):
        reason, row = decode_measurement(m)
        if reason is None:
            out.append((m, row))
    return out


def is_wave(row):
    return row["amplitude_1"] > 0.995 and row["amplitude_2"] < 0.005 and row["amplitude_3"] > 0.995


def last_header(m, name):
    vals = [h["value"] for h in (m["headers"] or []) if h["key"] == name]
    return vals[-1] if vals else None


def has_header(m, name):
    return any(h["key"] == name for h in (m["headers"] or []))


READING_RE = re.compile(
    r"\|(?P<id>-?\d+),(?P<det>-?\d+),(?P<ch>-?\d+),(?P<gal>-?\d+),(?P<us>-?\d+),"
    r"(?P<raw>[^,|]*),(?P<site>[^,|]*),(?P<cal>[^,|]*),(?P<gain>[^,|]*),(?P<amp>[^,|]*)\|")


def reading_changes(root):
    """[(order, values, unset)] for every regex match, in message order."""
    out = []
    for m in topic_messages(root, "readings.regex"):
        if m["body"] is None:
            continue
        text = m["body"].decode("utf-8", "replace")
        for i, g in enumerate(READING_RE.finditer(text)):
            vals, unset = {}, set()
            for col, grp, bits in (("reading_id", "id", 63), ("detector_id", "det", 7), ("channel", "ch", 15),
                                   ("galaxy_id", "gal", 31)):
                vals[col] = parse_int(g[grp], bits)
            us = parse_int(g["us"], 63)
            vals["sample_time"] = None if us is None else EPOCH + dt.timedelta(microseconds=us)
            vals["raw"] = g["raw"].encode("utf-8")
            vals["site"] = g["site"]
            vals["calibrated"] = g["cal"].lower() == "true"
            gain = parse_double(g["gain"])
            with np.errstate(over="ignore"):
                vals["gain"] = None if gain is None else float(np.float32(gain))
            vals["amplitude"] = parse_double(g["amp"])
            for k, v in list(vals.items()):
                if v is None:
                    unset.add(k)
            unset.add("note")
            out.append(((m["ts"], m["partition"], m["offset"], i), vals, unset))
    return out


def merge(base_rows, changes, key, columns, mode):
    """Apply ordered changes to base rows: 'insert' keeps first writes, 'upsert' set columns."""
    table_ = {r[key]: dict(r) for r in base_rows}
    for _, vals, unset in sorted(changes, key=lambda c: c[0]):
        k = vals[key]
        if k in table_:
            if mode == "upsert":
                for c in columns:
                    if c not in unset:
                        table_[k][c] = vals[c]
            continue
        table_[k] = {c: (None if c in unset else vals.get(c)) for c in columns}
    return list(table_.values())
