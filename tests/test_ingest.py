"""Ingestion: the quarantine holds exactly the malformed lines, and strict mode fails on them."""

from __future__ import annotations

import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.functions.parsing import SENSOR_FIELDS
from eventide.operators import ingest
from eventide.plans import sensors
from eventide.sources.tables import read_log_lines
from tests.conftest import assert_same_rows, data_dir

QUARANTINE_SQL = sensors.READINGS_SQL + "SELECT seq, line FROM sensor_log WHERE seq NOT IN (SELECT seq FROM readings)"


def test_quarantine_holds_the_malformed_lines(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="eventide-ingest-") + "/sensor"
    ingest.write_ingested(read_log_lines(spark, folder, "sensor_log"), SENSOR_FIELDS, out)
    assert_same_rows(ingest.read_quarantine(spark, out), QUARANTINE_SQL, folder)


def test_strict_mode_fails_on_a_malformed_line(spark):
    lines = read_log_lines(spark, data_dir("odd"), "sensor_log")
    with pytest.raises(Exception, match="malformed line"):
        ingest.readings(lines, strict=True).count()


def test_parser_edge_cases(spark):
    # Made-up sensor lines: extra field, short line, letters, decimals, spaces, sign, overflow, trailing commas.
    rows = [
        (1, "1,2,3,extra"), (2, "1,2"), (3, "s1,2,3"), (4, "1,2,3.5"), (5, " 1,2,3"), (6, "+1,-2,3"),
        (7, "1,2,99999999999"), (8, "1,2,3,,,"), (9, ""), (10, "1;2;3"),
    ]
    df = spark.createDataFrame(rows, "seq long, line string")
    got = sorted(tuple(r) for r in ingest.readings(df).collect())
    assert got == [(1, 1, 2, 3), (6, 1, -2, 3), (8, 1, 2, 3)]
    order = spark.createDataFrame([(1, "7,create,,100"), (2, "7, pay,xpayx,100")], "seq long, line string")
    got = sorted(tuple(r) for r in ingest.order_events(order).collect())
    assert got == [(1, 7, "create", "", 100), (2, 7, " pay", "xpayx", 100)]


def _python_reading(line):
    """The parsing rule in plain Python: trailing empty fields dropped, three signed ASCII integers that fit."""
    import re

    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return None
    limits = ((-(2**31), 2**31 - 1), (-(2**63), 2**63 - 1), (-(2**31), 2**31 - 1))
    values = []
    for text, (low, high) in zip(fields[:3], limits):
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        value = int(text)
        if not low <= value <= high:
            return None
        values.append(value)
    return tuple(values)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    lines=st.lists(
        st.text(alphabet=st.sampled_from(["1", "0", "9", "-", "+", ",", " ", "x", ".", "٣"]), max_size=14),
        min_size=1,
        max_size=40,
    )
)
def test_sensor_parser_matches_python_rule(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: (r.id, r.ts, r.vc) for r in ingest.readings(df).collect()}
    want = {i: v for i, line in enumerate(lines) if (v := _python_reading(line)) is not None}
    assert got == want
