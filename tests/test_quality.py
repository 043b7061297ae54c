"""Post-load checks match their reference SQL; the profile comparison agrees."""

from __future__ import annotations

import pytest

from paddock.plans import quality
from tests.oracle import assert_same

CASES = [
    (quality.run_partition_counts, quality.PARTITION_COUNTS_SQL),
    (quality.run_duplicate_result_keys, quality.DUPLICATE_RESULT_KEYS_SQL),
    (quality.run_profile_results, quality.PROFILE_RESULTS_SQL),
    (quality.run_validate_results, quality.VALIDATE_RESULTS_SQL),
    (quality.run_orphan_facts, quality.ORPHAN_FACTS_SQL),
    (quality.run_late_corrections, quality.LATE_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


def test_two_join_orders_agree(spark, odd_dir):
    rows = quality.run_compare_profiles(spark, odd_dir).collect()
    assert rows and all(r["agree"] for r in rows)


def test_results_log_keeps_every_copy(spark, odd_dir):
    from paddock.sources.drops import FeedArchive

    log = quality.run_append_results_log(spark, odd_dir)
    raw = FeedArchive(spark, odd_dir).feed("results")
    assert log.count() == raw.count()
    assert log.exceptAll(raw.toDF(*log.columns)).count() == 0
