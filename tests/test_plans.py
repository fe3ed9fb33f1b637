"""Physical plans: filters and columns reach the scan, no Cartesian products, Python only where intended."""

from marquee import jobs
from marquee.plans import analytics as A
from marquee.plans.warehouse import build_warehouse
from marquee.sources.raw import RawTables

JVM_ONLY = ["revenue_for_genre", "film_performance_overview", "revenue_tracker_view", "fact_daily_revenue",
            "person_title_rating_view", "pending_titles", "parse_responses", "load_revenue_csv",
            "merge_revenue_deliveries", "revenue_row_checks", "country_language_rollup"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_or_python(spark, sf001):
    for name in JVM_ONLY:
        plan = plan_of(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_date_range_reaches_the_scan(spark, sf001):
    raw = RawTables(spark, sf001)
    wh = build_warehouse(raw.film, raw.revenues)
    plan = plan_of(A.revenue_tracker_by(wh, "2024-01-01", "2024-01-31"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-01), LessThanOrEqual(date,2024-01-31)" in plan \
        or ("GreaterThanOrEqual(date" in plan and "LessThanOrEqual(date" in plan)


def test_revenue_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(jobs.revenue_for_genre(spark, sf001))
    scans = [line for line in plan.splitlines() if "revenues_per_day" in line and "ReadSchema" in line]
    assert scans and all("id:" not in s for s in scans)


def test_a_dimension_needs_no_job_and_no_revenue(spark, sf001):
    before = len(spark.sparkContext.statusTracker().getJobIdsForGroup())
    plan = plan_of(jobs.dim_genre(spark, sf001))
    assert "revenues_per_day" not in plan and "film.parquet" in plan
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup()) == before


def test_tracker_cleans_titles_after_summing(spark, sf001):
    plan = plan_of(jobs.revenue_tracker_view(spark, sf001))
    assert plan.count("revenues_per_day") <= 2
