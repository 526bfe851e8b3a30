"""Tests for the physical plans of every query that the corpus jobs execute."""

import re

import pytest

from tests.support.events import recorded
from tillbook.llm import jobs

CROSS_JOIN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"
PYTHON_OPERATOR_PATTERN = "EvalPython|InPandas|InArrow|ExistingRDD"


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (jobs.deduplicated_lines, f"{CROSS_JOIN_PATTERN}|{PYTHON_OPERATOR_PATTERN}"),
        (jobs.secret_findings, f"{CROSS_JOIN_PATTERN}|{PYTHON_OPERATOR_PATTERN}"),
        (jobs.nearest_embeddings, CROSS_JOIN_PATTERN),
        (jobs.document_token_counts, "Exchange"),
        (jobs.token_round_trip, "Exchange"),
    ],
    ids=["lines", "secrets", "neighbours", "counts", "ids"],
)
def test_job_plans_avoid_expensive_operators(spark, data_dir, tmp_path, job, absent):
    spark.sparkContext.setJobDescription(job.__name__)
    with recorded(spark, tmp_path / "events") as event_log:
        job(spark, str(data_dir / "sf0.001")).collect()
    spark.sparkContext.setJobDescription(None)
    plans = "".join(event_log.plans(job.__name__))
    assert "Scan parquet" in plans and not re.search(absent, plans)
