"""Reviews by region, category and year."""

import re
from datetime import datetime

from amity.plans import regions


def test_reviewers_are_spread_over_groups_where_they_arrive(spark, monkeypatch):
    # Made up for the test: a bar in two states, a cafe without categories, and a business that no directory row names.
    businesses = spark.createDataFrame(
        [("bar", "1 Main St, Reno, NV 89501", "Bars, Food"), ("bar", "2 Main St, Provo, UT 84601", "Bars"), ("cafe", "Reno, NV 89501", None)],
        "business_id string, full_address string, categories string")
    day = datetime(2020, 5, 1)
    reviews = spark.createDataFrame(
        [("ann", "bar", "4.0", day), ("ann", "bar", "2.0", day), ("bob", "bar", None, None), ("ann", "cafe", "5.0", day), ("cy", "gone", "1.0", day)],
        "user_id string, business_id string, stars string, review_time timestamp_ntz")
    monkeypatch.setattr(regions, "ROWS_PER_TASK", 10)
    report = regions.regional_review_report(businesses, reviews)
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in report.collect()}
    assert rows["", "", ""] == (4, 2, 3, 11 / 3)
    assert rows["NV", "", "2020"] == (3, 1, 3, 11 / 3)
    assert rows["UT", "Food", ""] == (3, 2, 2, 3.0)
    assert len(rows) == 3 * 3 * 2
    tasks = re.search(r"Exchange hashpartitioning\(user_id#\d+, (\d+)\), REPARTITION_BY_NUM", report._jdf.queryExecution().executedPlan().toString())
    assert int(tasks[1]) > 1
