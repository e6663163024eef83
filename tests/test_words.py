from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import words
from eventide.plans import behavior as behavior_plans
from eventide.plans import orders as order_plans
from eventide.plans import words as plans
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    ("word_count_batch", plans.word_count_batch, plans.WORD_COUNT_BATCH_SQL),
    ("tokenize_words", plans.tokenize_words, plans.TOKENIZE_WORDS_SQL),
    ("project_unit_pairs", plans.project_unit_pairs, plans.PROJECT_UNIT_PAIRS_SQL),
    ("word_count_by_file", plans.word_count_by_file, plans.WORD_COUNT_BY_FILE_SQL),
    ("top_words", plans.top_words, plans.TOP_WORDS_SQL),
    ("word_count_running", plans.word_count_running, plans.WORD_COUNT_RUNNING_SQL),
    ("line_count_running", plans.line_count_running, plans.LINE_COUNT_RUNNING_SQL),
    ("word_count_every_five", plans.word_count_every_five, plans.WORD_COUNT_EVERY_FIVE_SQL),
    ("window_label", plans.window_label, plans.WINDOW_LABEL_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


def test_token_edge_cases(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, " a"), (4, "a  "), (5, ""), (6, " "), (7, "a\tb"), (8, "x y  ")]
    df = spark.createDataFrame(rows, "line_id long, line string")
    got = {}
    for r in words.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    assert got[1] == [(0, "a"), (1, "b")]
    assert got[2] == [(0, "a"), (1, ""), (2, "b")]
    assert got[3] == [(0, ""), (1, "a")]
    assert got[4] == [(0, "a")]
    assert got[5] == [(0, "")]
    assert 6 not in got
    assert got[7] == [(0, "a\tb")]
    assert got[8] == [(0, "x y")]


def test_count_window_of_five(spark):
    rows = [(i, f"2024-06-03 00:00:{i:02d}", "a") for i in range(12)] + [
        (100 + i, f"2024-06-03 00:01:{i:02d}", "b") for i in range(4)
    ]
    df = spark.createDataFrame(rows, "line_id long, arrival_ts string, line string").selectExpr(
        "line_id", "cast(arrival_ts as timestamp) as arrival_ts", "line"
    )
    toks = words.tokenize(df, keep=("line_id", "arrival_ts"))
    got = sorted(tuple(r) for r in words.count_windows(words.running_word_counts(toks), 5).collect())
    assert got == [("a", 1, 5, 4), ("a", 2, 5, 9)]

MORE = [
    ("word_count_clock_tumbling", plans.word_count_clock_tumbling, plans.WORD_COUNT_CLOCK_TUMBLING_SQL),
    ("word_count_clock_session", plans.word_count_clock_session, plans.WORD_COUNT_CLOCK_SESSION_SQL),
    ("ingest_behavior_log", behavior_plans.ingest_behavior_log, behavior_plans.INGEST_BEHAVIOR_LOG_SQL),
    ("filter_page_views", behavior_plans.filter_page_views, behavior_plans.FILTER_PAGE_VIEWS_SQL),
    ("page_views_running", behavior_plans.page_views_running, behavior_plans.PAGE_VIEWS_RUNNING_SQL),
    ("page_views_labelled", behavior_plans.page_views_labelled, behavior_plans.PAGE_VIEWS_LABELLED_SQL),
    ("unique_visitors_running", behavior_plans.unique_visitors_running, behavior_plans.UNIQUE_VISITORS_RUNNING_SQL),
    ("page_views_hourly", behavior_plans.page_views_hourly, behavior_plans.PAGE_VIEWS_HOURLY_SQL),
    ("top_items_hourly", behavior_plans.top_items_hourly, behavior_plans.TOP_ITEMS_HOURLY_SQL),
    ("user_funnel", behavior_plans.user_funnel, behavior_plans.USER_FUNNEL_SQL),
    ("behavior_counts", behavior_plans.behavior_counts, behavior_plans.BEHAVIOR_COUNTS_SQL),
    ("ingest_order_log", order_plans.ingest_order_log, order_plans.INGEST_ORDER_LOG_SQL),
    ("ingest_receipt_log", order_plans.ingest_receipt_log, order_plans.INGEST_RECEIPT_LOG_SQL),
    ("filter_pay_lines", order_plans.filter_pay_lines, order_plans.FILTER_PAY_LINES_SQL),
    ("match_payments_receipts", order_plans.match_payments_receipts, order_plans.MATCH_PAYMENTS_RECEIPTS_SQL),
    ("reconcile_payments", order_plans.reconcile_payments, order_plans.RECONCILE_PAYMENTS_SQL),
    ("reconcile_time_bounded", order_plans.reconcile_time_bounded, order_plans.RECONCILE_TIME_BOUNDED_SQL),
    ("reconcile_latency", order_plans.reconcile_latency, order_plans.RECONCILE_LATENCY_SQL),
    ("unmatched_payments", order_plans.unmatched_payments, order_plans.UNMATCHED_PAYMENTS_SQL),
    ("unmatched_receipts", order_plans.unmatched_receipts, order_plans.UNMATCHED_RECEIPTS_SQL),
    ("order_pay_timeout", order_plans.order_pay_timeout, order_plans.ORDER_PAY_TIMEOUT_SQL),
    ("receipts_by_channel", order_plans.receipts_by_channel, order_plans.RECEIPTS_BY_CHANNEL_SQL),
    ("union_line_streams", order_plans.union_line_streams, order_plans.UNION_LINE_STREAMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", MORE, ids=[c[0] for c in MORE])
def test_more_queries_match_sql(spark, scale, name, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, scale):
    folder = data_dir(scale)
    words_exact = duck(folder).execute(plans.DISTINCT_WORDS_EXACT_SQL).fetchone()[0]
    words_est = plans.distinct_words_approx(spark, folder).first()[0]
    assert abs(words_est - words_exact) <= 0.05 * words_exact
    uv_exact = duck(folder).execute(behavior_plans.UNIQUE_VISITORS_EXACT_SQL).fetchone()[0]
    uv_est = behavior_plans.unique_visitors_approx(spark, folder).first()[0]
    assert abs(uv_est - uv_exact) <= 0.05 * uv_exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_meet_bounds(spark, scale):
    folder = data_dir(scale)
    shares = {w: (c, s) for w, c, s in duck(folder).execute(plans.WORD_SHARES_SQL).fetchall()}
    total = sum(c for c, _ in shares.values())
    got = {r.word: r.est_cnt for r in plans.top_words_approx(spark, folder).collect()}
    for word, (cnt, share) in shares.items():
        if share >= 0.001:
            assert word in got
    for word, est in got.items():
        cnt, share = shares[word]
        assert share >= 0.0008
        assert abs(est - cnt) <= 0.0002 * total


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(st.text(alphabet=st.sampled_from([" ", "a", "B", "\t", " ", "é", ",", "\r"]), max_size=12), min_size=1, max_size=30))
def test_tokenizer_matches_python_split_rule(spark, lines):
    from eventide.plans.extend import split_words

    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {}
    for r in words.tokenize(df).collect():
        got.setdefault(r.line_id, []).append((r.pos, r.word))
    want = {i: list(enumerate(split_words(line))) for i, line in enumerate(lines) if split_words(line)}
    assert got == want
