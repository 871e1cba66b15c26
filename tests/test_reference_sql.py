"""Every job with a reference SQL statement returns the same rows as DuckDB on the small tables."""

import pytest

from eventide.plans import actions, custom, event_log, profiles, queue, users, words
from helpers import bag, duck

CASES = [
    (actions, "action_parse"), (actions, "window_action_count"), (actions, "window_avg_duration"),
    (actions, "window_avg_duration_fine"), (actions, "window_count_first_action"),
    (actions, "window_max_duration"), (actions, "window_longest_action"),
    (actions, "window_action_metrics"), (actions, "page_type_window_avg"),
    (actions, "top_types_per_page"), (actions, "top_actions_per_user"), (actions, "top_actions_report"),
    (actions, "tumbling_avg_duration"), (actions, "user_running_duration"),
    (profiles, "profile_parse"), (profiles, "profiles_many_friends"), (profiles, "profile_friends_flat"),
    (profiles, "profile_summary"), (profiles, "friends_per_gender_running"),
    (profiles, "friends_per_gender_total"), (profiles, "profile_running_friend_sum"),
    (profiles, "running_sum_first_fields"), (profiles, "running_max_friends"),
    (profiles, "running_min_friends"), (profiles, "running_argmax_first"),
    (profiles, "running_argmax_last"), (profiles, "running_argmin_first"),
    (profiles, "gender_friend_summary"), (profiles, "profile_friend_pairs"),
    (words, "tokens_space"), (words, "tokens_whitespace"), (words, "tokens_nonword"),
    (words, "batch_word_count"), (words, "running_word_count"), (words, "running_word_count_upper"),
    (words, "tumbling_word_count"), (words, "tumbling_word_count_nonword"),
    (words, "tumbling_word_count_lower"),
    (event_log, "event_log_text_overwrite"), (event_log, "event_log_csv_export"),
    (event_log, "event_log_parquet_sink"), (event_log, "event_type_window_counts"),
    (queue, "queue_value_decode"), (queue, "queue_bounded_backfill"), (queue, "queue_event_parse"),
    (queue, "queue_user_window_counts"), (queue, "queue_event_quarantine"),
    (actions, "action_quarantine"), (profiles, "profile_quarantine"),
    (custom, "window_reduce_custom"), (custom, "custom_mergeable_aggregate"),
    (custom, "custom_window_process"), (custom, "custom_row_expand"), (custom, "custom_ordered_fold"),
    (words, "common_phrases"), (users, "page_flow"), (users, "user_overview"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, small_dir, module, name):
    got = getattr(module, name)(spark, small_dir)
    want = duck(small_dir, getattr(module, name.upper() + "_SQL"))
    assert bag(got.collect()) == bag(want)
