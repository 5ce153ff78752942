"""Test that operators return the same rows when shuffle outputs are lost mid-query, as happens on executor loss."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from shelfwatch.llm import queries
from tests.compare import assert_same_rows


def with_lost_shuffles(spark, action):
    """Run `action`, unregistering all shuffle outputs whenever none of the active jobs has been disrupted yet."""
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark.sparkContext.statusTracker()
    disrupted_jobs = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.02).not_done:
            if (
                active_jobs := tracker.getActiveJobsIds()
            ) and disrupted_jobs.isdisjoint(active_jobs):
                env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
                disrupted_jobs.update(active_jobs)
    assert disrupted_jobs
    return future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.simhash_groups,
        queries.personal_data_spans,
        queries.packed_pieces,
        queries.quality_verdicts,
        queries.repeated_passages,
    ],
)
def test_shuffle_loss_does_not_change_results(spark, small_dir, query):
    def run_query():
        return query(spark, small_dir).collect()

    assert_same_rows(with_lost_shuffles(spark, run_query), run_query())
