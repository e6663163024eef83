from __future__ import annotations

import pytest

from eventide.plans import extend as plans
from tests.conftest import assert_same_rows, data_dir

CASES = [
    ("udf_map", plans.udf_map, plans.UDF_MAP_SQL),
    ("udf_flat_map", plans.udf_flat_map, plans.UDF_FLAT_MAP_SQL),
    ("udf_reduce", plans.udf_reduce, plans.UDF_REDUCE_SQL),
    ("udf_process", plans.udf_process, plans.UDF_PROCESS_SQL),
    ("udf_keyed_process", plans.udf_keyed_process, plans.UDF_KEYED_PROCESS_SQL),
    ("udf_co_process", plans.udf_co_process, plans.UDF_CO_PROCESS_SQL),
    ("udf_window_process", plans.udf_window_process, plans.UDF_WINDOW_PROCESS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


def test_split_words_rule():
    assert plans.split_words("a  b") == ["a", "", "b"]
    assert plans.split_words(" a") == ["", "a"]
    assert plans.split_words("a  ") == ["a"]
    assert plans.split_words("") == [""]
    assert plans.split_words("   ") == []
    assert plans.split_words("a\tb") == ["a\tb"]


def test_co_process_repeated_keys(spark):
    from eventide.operators import extend

    # Made-up payments and receipts sharing one transaction id.
    pays = spark.createDataFrame(
        [(1, 1, "t", 10, "pay", 100), (2, 2, "t", 11, "pay", 101), (5, 5, "t", 12, "pay", 102)],
        "seq long, pay_seq long, tx_id string, order_id long, event_type string, pay_time long",
    )
    rcpts = spark.createDataFrame(
        [(3, 3, "t", "card", 99), (4, 4, "t", "bank", 98)],
        "seq long, receipt_seq long, tx_id string, pay_channel string, receipt_time long",
    )
    schema = (
        "pay_seq bigint, receipt_seq bigint, tx_id string, order_id bigint, event_type string, "
        "pay_time bigint, pay_channel string, receipt_time bigint"
    )
    out = extend.co_process(pays, rcpts, ["tx_id"], ["seq"], plans.on_payment, plans.on_receipt, lambda: None, schema)
    assert sorted((r.pay_seq, r.receipt_seq) for r in out.collect()) == [(2, 3), (2, 4)]


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_associative_fold_equals_sequential_fold(spark, buckets):
    from eventide.operators import extend

    rows = [(i, 7 if i % 3 else 1 + i % 5, 1000 - i, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, id int, ts long, vc int")
    schema = "seq bigint, id int, ts bigint, vc int"
    sequential = sorted(tuple(r) for r in extend.fold_in_order(df, ["id"], ["seq"], plans.keep_highest, schema).collect())
    parallel = extend.fold_in_order(df, ["id"], ["seq"], plans.keep_highest, schema, associative=True, buckets=buckets)
    assert sorted(tuple(r) for r in parallel.collect()) == sequential


def test_windows_over_several_batches(spark):
    """Rows reach Python three at a time, so that windows begin and end within batches and span many."""
    from eventide.operators import extend

    rows = [(k, i) for k in ("a", "b", None) for i in [*range(11), 12, 13, 31]]
    df = spark.createDataFrame(rows, "k string, s long").selectExpr("k", "timestamp_seconds(s) AS at")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        found = extend.process_windows(df.coalesce(1), "k", "at", 10, lambda k, start, end, part: [(None if k != k else k, start.second, len(part))], "k string, s int, n long").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert sorted(map(tuple, found), key=str) == sorted([(k, s, n) for k in ("a", "b", None) for s, n in ((0, 10), (10, 3), (30, 1))], key=str)
