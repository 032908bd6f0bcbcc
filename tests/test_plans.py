"""Physical plans: no Python evaluation, no Cartesian products, filters pushed to the scan."""

import inspect

import pytest

from amity import jobs

# Jobs that run actions while building (iterative rounds, streams, model fitting).
EAGER = {"connected_components", "k_core_numbers", "k_truss_numbers", "friend_communities",
         "rating_prediction", "business_recommendations", "second_degree_reach"}


def lazy_jobs():
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__ or name.startswith("stream_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"] and name not in EAGER:
            names.append(name)
    return sorted(names)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


# Spark ML's ALS scores blocks of reviewer factors against blocks of business
# factors with a Cartesian product when it ranks all businesses for a
# reviewer; that one job is checked for Python evaluation only.
CARTESIAN_BY_DESIGN = {"business_recommendations"}


@pytest.mark.parametrize("name", lazy_jobs() + sorted(EAGER))
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    bad_nodes = ["BatchEvalPython", "ArrowEvalPython"]
    if name not in CARTESIAN_BY_DESIGN:
        bad_nodes += ["CartesianProduct", "BroadcastNestedLoopJoin"]
    for bad in bad_nodes:
        assert bad not in plan, f"{name}: {bad}"


def test_location_filter_reaches_scan(spark, data_dir):
    plan = _plan(jobs.location_businesses(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(full_address), StringContains(full_address,Quillfield, CA)]" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.business_review_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<review_id:string,user_id:string,business_id:string>" in plan


def test_top_k_is_not_a_full_sort(spark, data_dir):
    plan = _plan(jobs.top_reviewers(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan


def test_top_pairs_broadcast_is_bounded(spark, data_dir):
    plan = _plan(jobs.top_pairs_with_profiles(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
