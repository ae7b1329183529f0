"""Imports, landing, catalog tables, exports and the report workflow."""

from __future__ import annotations

import math
import os
import re

import pytest


def test_line_rejects_cases(spark):
    from wavelake.sources.text_tables import line_rejects

    # Made-up landed lines, most of them deliberately malformed.
    lines = ["a,1,2,3,4,0.1234,0.1234,0.1234,5\r", "", "a,1,2", "a,1,2,3,4,0.1,0.1234,0.1234,5",
             "a,1,2,3,4,0.1234,0.1234,0.1234,5,x", "null,null,2,3,4,null,0.1234,0.1234,null", "a, 1,2,3,4,0.1234,0.1234,0.1234,5"]
    got = {r.line: (r.reason, r.field) for r in line_rejects(spark.createDataFrame([(s,) for s in lines], "line string")).collect()}
    assert got == {"": ("blank_line", None), "a,1,2": ("short_line", None),
                   "a,1,2,3,4,0.1,0.1234,0.1234,5": ("bad_value", "amplitude_1"),
                   "a,1,2,3,4,0.1234,0.1234,0.1234,5,x": ("extra_fields", None),
                   "a, 1,2,3,4,0.1234,0.1234,0.1234,5": ("bad_value", "detector_id")}
