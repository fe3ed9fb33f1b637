"""Costly steps run once: on distinct titles or files, and with one shuffle."""

import re

from marquee import jobs


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_file_names_are_cut_after_grouping(spark, sf001):
    report = jobs.tracker_lookup_store(spark, sf001)
    assert "regexp_extract" not in optimized(report)
    assert report.where("file_name rlike '^titles=[0-9]+/dates=[0-9]+/[^/]+$'").count() == report.count()


def test_copies_and_conflicts_of_an_id_need_one_shuffle(spark, sf001):
    plan = jobs.dedup_revenue_rows(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_titles_are_cleaned_once_and_not_per_figure(spark, sf001):
    for job in (jobs.pending_titles, jobs.revenue_tracker_view, jobs.film_country_view):
        assert optimized(job(spark, sf001)).count("regexp_replace(") == 1, job.__name__


def test_daily_figures_are_built_once(spark, sf001):
    assert optimized(jobs.revenue_gap_fill(spark, sf001)).count("regexp_replace(") == 1


def test_forecast_reads_saved_figures(spark, sf001):
    assert "regexp_replace(" not in optimized(jobs.daily_revenue_forecast(spark, sf001))


def test_figures_of_release_runs_are_summed_per_day_once(spark, sf001):
    assert len(re.findall(r"Aggregate \[[^]]*\bdate#", optimized(jobs.film_release_runs(spark, sf001)))) == 1
