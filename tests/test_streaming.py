"""Streaming jobs on small landing folders: results survive restarts and match the table operators."""

from __future__ import annotations

import os
import tempfile

import pytest

from eventide.streaming import jobs, sinks, sources
from eventide.streaming import lateness as stream_lateness


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_word_totals_resume_after_restart(spark):
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    landing, out, chk = f"{root}/landing", f"{root}/out", f"{root}/chk"
    schema = sources.WORD_LINES_SCHEMA
    first = [(1, "f", 1, None, "a b"), (2, "f", 2, None, "a  b")]
    second = [(3, "f", 3, None, "b"), (4, "f", 4, None, "  ")]
    _land(spark, first, schema, landing, "part1")

    def run():
        stream = sources.log_stream(spark, landing, schema)
        sinks.run_until_drained(sinks.upsert_table(jobs.word_totals(stream), out, chk))

    run()
    _land(spark, second, schema, landing, "part2")
    run()
    run()
    got = {r.word: r.cnt for r in sinks.read_upserted(spark, out, ["word"]).collect()}
    assert got == {"a": 2, "b": 3, "": 1}


def test_window_lateness_across_micro_batches(spark):
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    landing, work, chk = f"{root}/landing", f"{root}/work", f"{root}/chk"
    schema = sources.LOG_SCHEMA
    lines = ["1,1,1", "1,6,2", "1,4,4", "1,7,8", "1,3,16", "1,9,32", "1,2,64", "1,2,128"]
    rows = [(seq, None, None, line) for seq, line in enumerate(lines, start=1)]

    def run():
        stream = sources.log_stream(spark, landing, schema)
        writer = stream.writeStream.foreachBatch(stream_lateness.windows_with_lateness(work)).option(
            "checkpointLocation", chk
        )
        sinks.run_until_drained(writer)

    _land(spark, rows[:4], schema, landing, "part1")
    run()
    _land(spark, rows[4:], schema, landing, "part2")
    run()
    stream_lateness.finish_windows(spark, work)
    firings = sorted(tuple(r) for r in stream_lateness.read_firings(spark, work).collect())
    assert firings == [(1, 0, 5, 1, 1, 5), (1, 0, 5, 2, 1, 21), (1, 5, 10, 1, 6, 42)]
    late = sorted(r.seq for r in stream_lateness.read_too_late(spark, work).collect())
    assert late == [7, 8]


def test_event_sessions_across_micro_batches(spark):
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    landing, work, chk = f"{root}/landing", f"{root}/work", f"{root}/chk"
    schema = sources.LOG_SCHEMA
    lines = ["1,10,1", "1,14,2", "1,18,4", "1,19,8", "1,6,16"]
    rows = [(seq, None, None, line) for seq, line in enumerate(lines, start=1)]

    def run():
        stream = sources.log_stream(spark, landing, schema)
        writer = stream.writeStream.foreachBatch(stream_lateness.event_sessions_stream(work)).option(
            "checkpointLocation", chk
        )
        sinks.run_until_drained(writer)

    _land(spark, rows[:2], schema, landing, "part1")
    run()
    _land(spark, rows[2:], schema, landing, "part2")
    run()
    stream_lateness.finish_sessions(spark, work)
    got = sorted(tuple(r) for r in stream_lateness.read_sessions(spark, work).collect())
    assert got == [(1, 6, 24, 10, 31, 5)]


def _run_sensor_job(spark, rows_parts, build, mode="update"):
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    landing, out, chk = f"{root}/landing", f"{root}/out", f"{root}/chk"
    for i, rows in enumerate(rows_parts):
        _land(spark, rows, sources.LOG_SCHEMA, landing, f"part{i}")
        stream = sources.log_stream(spark, landing, sources.LOG_SCHEMA)
        writer = sinks.upsert_table(build(stream), out, chk) if mode == "update" else sinks.append_table(
            build(stream), out, chk
        )
        sinks.run_until_drained(writer)
    return out


def test_streaming_rolling_aggregates(spark):
    lines = ["1,10,20", "1,12,50", "2,11,7", "1,11,50", "1,15,30"]
    rows = [(seq, None, None, line) for seq, line in enumerate(lines, start=1)]
    out = _run_sensor_job(spark, [rows[:2], rows[2:]], jobs.sensor_max_by)
    got = sorted(tuple(r) for r in sinks.read_upserted(spark, out, ["id"]).collect())
    assert got == [(1, 12, 50, 2), (2, 11, 7, 3)]
    out = _run_sensor_job(spark, [rows[:2], rows[2:]], jobs.sensor_latest)
    got = sorted(tuple(r) for r in sinks.read_upserted(spark, out, ["id"]).collect())
    assert got == [(1, 15, 50), (2, 11, 7)]
    out = _run_sensor_job(spark, [rows[:2], rows[2:]], jobs.watermark_trace)
    assert [r.watermark_ms for r in sinks.read_upserted(spark, out, []).collect()] == [13000]


def test_streaming_fold_and_window_hooks(spark):
    from eventide.operators import extend

    lines = ["1,10,20", "1,12,50", "2,11,7", "1,11,50", "1,15,30"]
    rows = [(seq, None, None, line) for seq, line in enumerate(lines, start=1)]

    def keep_highest(prev, row):
        return {"seq": row["seq"], "id": row["id"], "ts": row["ts"], "vc": max(prev["vc"], row["vc"])}

    def fold(stream):
        from eventide.operators import ingest

        return extend.fold_in_order_stream(
            ingest.readings(stream), ["id"], ["seq"], keep_highest, "seq bigint, id int, ts bigint, vc int"
        )

    out = _run_sensor_job(spark, [rows[:2], rows[2:]], fold, mode="append")
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [(1, 1, 10, 20), (2, 1, 12, 50), (3, 2, 11, 7), (4, 1, 11, 50), (5, 1, 15, 50)]


def test_stream_stream_pairs_never_expire(spark):
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    out, chk = f"{root}/out", f"{root}/chk"
    # Made-up order and receipt lines; the receipt for t2 arrives one batch after its payment.
    orders = [(1, None, None, "7,pay,t1,100"), (2, None, None, "8,pay,t2,101"), (5, None, None, "9,pay,t1,102")]
    rcpts = [(3, None, None, "t1,card,99"), (4, None, None, "t3,bank,98"), (6, None, None, "t2,card,120")]
    parts = [(orders[:2], rcpts[:1]), (orders[2:], rcpts[1:])]
    for i, (o, r) in enumerate(parts):
        _land(spark, o, sources.LOG_SCHEMA, f"{root}/orders", f"part{i}")
        _land(spark, r, sources.LOG_SCHEMA, f"{root}/receipts", f"part{i}")
        o_stream = sources.log_stream(spark, f"{root}/orders", sources.LOG_SCHEMA)
        r_stream = sources.log_stream(spark, f"{root}/receipts", sources.LOG_SCHEMA)
        sinks.run_until_drained(sinks.append_table(jobs.matched_pairs(o_stream, r_stream), out, chk))
    got = sorted((r.pay_seq, r.receipt_seq) for r in spark.read.parquet(out).collect())
    assert got == [(1, 3), (2, 6), (5, 3)]


def test_window_process_stream_closes_windows(spark):
    from eventide.operators import extend, words

    root = tempfile.mkdtemp(prefix="eventide-stream-")
    landing, out, chk = f"{root}/landing", f"{root}/out", f"{root}/chk"
    schema = sources.WORD_LINES_SCHEMA
    import datetime

    t0 = datetime.datetime(2024, 6, 3, 0, 0, 1)
    rows = [(1, "f", 1, t0, "a b"), (2, "f", 2, t0 + datetime.timedelta(seconds=3), "a"),
            (3, "f", 3, t0 + datetime.timedelta(seconds=7), "b"),
            (4, None, None, datetime.datetime(2100, 1, 1), "end")]

    # The last row moves the watermark far ahead; its own window never closes.
    def label(word, start, end, frame):
        return [(word, start, end, len(frame))]

    for i, part in enumerate([rows[:2], rows[2:]]):
        _land(spark, part, schema, landing, f"part{i}")
        toks = words.tokenize(sources.log_stream(spark, landing, schema), keep=("arrival_ts",))
        job = extend.process_windows_stream(
            toks.select("word", "arrival_ts"), "word", "arrival_ts", 5, label,
            "word string, window_start timestamp, window_end timestamp, cnt bigint",
        )
        sinks.run_until_drained(sinks.append_table(job, out, chk))
        sinks.run_until_drained(sinks.append_table(job, out, chk))
    got = sorted((r.word, r.window_start.second, r.cnt) for r in spark.read.parquet(out).collect())
    assert got == [("a", 0, 2), ("b", 0, 1), ("b", 5, 1)]


def test_upsert_snapshot_reads_equal_full_reads(spark):
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    landing, out, chk = f"{root}/landing", f"{root}/out", f"{root}/chk"
    schema = sources.WORD_LINES_SCHEMA
    batches = [[(1, "f", 1, None, "a b")], [(2, "f", 2, None, "b c")], [(3, "f", 3, None, "c c a")]]
    snap = None
    for i, rows in enumerate(batches):
        _land(spark, rows, schema, landing, f"part{i}")
        stream = sources.log_stream(spark, landing, schema)
        sinks.run_until_drained(sinks.upsert_table(jobs.word_totals(stream), out, chk))
        if i == 1:
            snap = sinks.snapshot_upserted(spark, out, ["word"], f"{root}/snapshots")
    full = sorted(tuple(r) for r in sinks.read_upserted(spark, out, ["word"]).collect())
    from_snapshot = sorted(tuple(r) for r in sinks.read_upserted(spark, out, ["word"], *snap).collect())
    assert full == from_snapshot == [("a", 2), ("b", 2), ("c", 3)]


def test_text_file_stream_picks_up_each_file_once(spark):
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    landing, out, chk = f"{root}/landing", f"{root}/out", f"{root}/chk"
    os.makedirs(f"{landing}/notes", exist_ok=True)
    # Made-up text files landing one after the other.
    with open(f"{landing}/notes/a.txt", "w", encoding="utf-8", newline="") as handle:
        handle.write("first line\n\nthird\r line\n")
    stream = sources.text_file_stream(spark, landing)
    sinks.run_until_drained(sinks.append_table(stream, out, chk))
    with open(f"{landing}/b.txt", "w", encoding="utf-8", newline="") as handle:
        handle.write("only line\n")
    stream = sources.text_file_stream(spark, landing)
    sinks.run_until_drained(sinks.append_table(stream, out, chk))
    sinks.run_until_drained(sinks.append_table(sources.text_file_stream(spark, landing), out, chk))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [
        ("b.txt", 1, "only line"),
        ("notes/a.txt", 1, "first line"),
        ("notes/a.txt", 2, ""),
        ("notes/a.txt", 3, "third\r line"),
    ]


def test_union_of_two_line_streams_keeps_duplicates(spark):
    root = tempfile.mkdtemp(prefix="eventide-stream-")
    out, chk = f"{root}/out", f"{root}/chk"
    _land(spark, [(1, None, None, "x"), (2, None, None, "x")], sources.LOG_SCHEMA, f"{root}/a", "p")
    _land(spark, [(3, None, None, "x")], sources.LOG_SCHEMA, f"{root}/b", "p")
    streams = {
        "a": sources.log_stream(spark, f"{root}/a", sources.LOG_SCHEMA),
        "b": sources.log_stream(spark, f"{root}/b", sources.LOG_SCHEMA),
    }
    sinks.run_until_drained(sinks.append_table(jobs.union_lines(streams), out, chk))
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == [("a", 1, "x"), ("a", 2, "x"), ("b", 3, "x")]


def _sensor_batch(spark, rows):
    return spark.createDataFrame([(seq, f"{sensor},{ts},{vc}") for seq, sensor, ts, vc in rows], "seq long, line string")


def test_session_of_a_silent_sensor_is_written_when_it_closes(spark, tmp_path):
    step = stream_lateness.event_sessions_stream(str(tmp_path))
    step(_sensor_batch(spark, [(1, 1, 100, 5), (2, 2, 101, 5)]), 0)
    step(_sensor_batch(spark, [(3, 2, 9000, 5)]), 1)
    assert (1, 100, 105) in [tuple(r)[:3] for r in stream_lateness.read_sessions(spark, str(tmp_path)).collect()]
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/state/batch=1").collect()] == [2]


def test_missing_state_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        stream_lateness.event_sessions_stream(str(tmp_path))(_sensor_batch(spark, [(1, 1, 100, 5)]), 4)


def test_payments_and_receipts_without_a_partner_come_out_and_leave_the_state(spark, tmp_path):
    orders = [["1,pay,a,1000", "2,pay,b,1000", "3,pay,c,1000"], ["4,pay,d,99000"]]
    receipts = [["a,card,900", "b,card,1061", "x,card,5"], ["d,card,99000"]]
    unmatched = []
    for part in range(2):
        for side, lines in (("orders", orders[part]), ("receipts", receipts[part])):
            rows = [(part * 10 + i, line) for i, line in enumerate(lines)]
            spark.createDataFrame(rows, "seq long, line string").coalesce(1).write.parquet(f"{tmp_path}/{side}/{part}")
        sides = [sources.log_stream(spark, f"{tmp_path}/{side}", "seq long, line string") for side in ("orders", "receipts")]
        query = sinks.run_until_drained(sinks.append_table(jobs.reconciled_within(*sides), f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        found = spark.read.parquet(f"{tmp_path}/out").collect()
        unmatched.append({(r.tx_id, r.pay_time, r.receipt_time) for r in found if None in (r.pay_seq, r.receipt_seq)})
    assert unmatched == [set(), {("b", None, 1061), ("b", 1000, None), ("c", 1000, None), ("x", None, 5)}]
    assert sorted(r.tx_id for r in found if None not in (r.pay_seq, r.receipt_seq)) == ["a", "d"]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2
