"""Test every job that has an exact result against its SQL spec.

Jobs on small tables spend most of their time waiting, so the selected comparisons are submitted to
a thread pool up front and each test waits on its own future. Query plans are checked for every
execution a job triggers, including writes.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.awkward import SKEW_CONF
from tests.support.compare import assert_matches_sql
from tests.support.events import recorded
from tillbook.jobs import all_jobs, discover_jobs
from tillbook.specs import find_spec_files, load_spec_sql

JOBS = all_jobs()
JOBS_WITH_SPECS = [name for name in JOBS if name in find_spec_files()]
CASES = [(name, "awkward") for name in JOBS_WITH_SPECS]
CASES += [
    (name, "sf0.01") for name in JOBS_WITH_SPECS if name not in discover_jobs("steps")
]

# Physical plan operators that do not scale.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_dir, tmp_path_factory):
    skew_session = spark.newSession()
    for key, value in SKEW_CONF.items():
        skew_session.conf.set(key, value)
    inputs = {
        "awkward": (skew_session, awkward_dir),
        "sf0.01": (spark, str(data_dir / "sf0.01")),
    }

    def check_job(job_name: str, dataset: str) -> None:
        session, input_dir = inputs[dataset]
        session.sparkContext.setJobDescription(f"{job_name} on {dataset}")
        result_df = JOBS[job_name](session, input_dir)
        assert assert_matches_sql(result_df, load_spec_sql(job_name), input_dir) > 0
        plans = log.plans(f"{job_name} on {dataset}")
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            for plan in plans
            if operator in plan
        ]
        # Check only the final plan: earlier executions may fetch one row as an emptiness check.
        assert "CollectLimit" not in plans[-1]

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params["case"] for item in selected_tests]
    event_log_path = tmp_path_factory.mktemp("specs") / "events"
    with recorded(spark, event_log_path) as log, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        yield {case: pool.submit(check_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_spec_with_scalable_plan(comparisons, case):
    comparisons[case].result()
