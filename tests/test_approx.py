"""Approximate reports stay within their stated error against exact computations."""

import math

from pyspark.sql import functions as F

from marquee.functions import clean_title
from marquee.plans import analytics as A
from marquee.plans.warehouse import build_warehouse
from marquee.sources.raw import RawTables


def test_distinct_titles_per_day_error(spark, sf01):
    revenues = RawTables(spark, sf01).revenues
    exact = {r["date"]: r["n"] for r in revenues.groupBy("date").agg(
        F.countDistinct(clean_title("title")).alias("n")).collect()}
    approx = {r["date"]: r["titles_approx"] for r in A.approx_distinct_titles_per_day(revenues).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[d] - n) / n if n else float(approx[d] != 0) for d, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_rank_error(spark, sf01):
    raw = RawTables(spark, sf01)
    wh = build_warehouse(raw.film, raw.revenues)
    genres = wh.dim_genre.select(F.col("id").alias("dim_genre_id"), "genre")
    values = (wh.film_genre.join(wh.fact_daily_revenue.where(F.col("revenue").isNotNull()), "dim_film_id")
              .join(genres, "dim_genre_id").groupBy("genre").agg(F.sort_array(F.collect_list("revenue")).alias("v")))
    exact = {r["genre"]: r["v"] for r in values.collect()}
    for r in A.approx_revenue_quantiles_by_genre(wh).collect():
        v = exact[r["genre"]]
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
