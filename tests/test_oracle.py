"""Every plan that has a SQL statement of its result matches DuckDB on the sf0.01 tables and on the odd tables."""

import pytest

from rivulet.plans import logs, words
from rivulet.plans import baskets
from tests.compare import assert_same, duck


MORE = [
    (logs.log_body_text, logs.LOG_BODY_TEXT_SQL),
    (logs.access_log_records, logs.ACCESS_LOG_RECORDS_SQL),
    (logs.log_malformed_events, logs.LOG_MALFORMED_EVENTS_SQL),
    (logs.raw_log_archive, logs.RAW_LOG_ARCHIVE_SQL),
    (words.topic_message_dedup, words.TOPIC_MESSAGE_DEDUP_SQL),
    (words.topic_message_values, words.TOPIC_MESSAGE_VALUES_SQL),
]


@pytest.mark.parametrize("plan,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_row_level_matches_sql(spark, request, which, plan, sql):
    folder = request.getfixturevalue(which)
    assert_same(plan(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approximate_distinct_counts_stay_within_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    pairs = [
        (logs.approx_distinct_referers_hourly, logs.distinct_referers_hourly, "referers_estimate", "referers", "requests"),
        (words.approx_distinct_words_per_window, words.distinct_words_per_window, "distinct_estimate", "distinct_words", "words"),
    ]
    for approx, exact, est_col, d_col, n_col in pairs:
        est = {r["window_end"]: (r[est_col], r[n_col]) for r in approx(spark, folder).collect()}
        truth = {r["window_end"]: (r[d_col], r[n_col]) for r in exact(spark, folder).collect()}
        assert est.keys() == truth.keys()
        for w, (d, n) in truth.items():
            e, n_est = est[w]
            assert n_est == n
            assert abs(e - d) <= max(2, 0.05 * d), (w, e, d)
