"""The predictive reports meet their quality bars on held-out data."""

from pyspark.sql import functions as F

from marquee.plans import models as M
from marquee.plans.warehouse import build_warehouse
from marquee.sources.raw import RawTables


def test_forecast_not_worse_than_last_value(spark, sf01):
    raw = RawTables(spark, sf01)
    wh = build_warehouse(raw.film, raw.revenues)
    forecast = M.daily_revenue_forecast(wh)
    last = wh.title_daily().where(F.col("date") < F.lit(M.FORECAST_START)).groupBy("title").agg(
        F.max_by("revenue", "date").alias("last"))
    r = forecast.join(last, "title").agg(
        F.sum(F.abs(F.col("forecast") - F.col("actual"))).alias("model"),
        F.sum(F.abs(F.col("last") - F.col("actual"))).alias("rule"),
        F.count(F.lit(1)).alias("n")).first()
    assert r["n"] == forecast.count() > 0
    assert r["model"] <= r["rule"] + 1e-6


def test_rating_model_beats_the_mean(spark, sf01):
    film = RawTables(spark, sf01).film
    scored = M.rating_from_metadata_model(film)
    rows = M.rating_features(film).where(F.col("label").isNotNull())
    test_ids = F.substring("imdbID", -1, 1).isin("0", "1")
    mean = rows.where(~test_ids).agg(F.avg("label")).first()[0]
    r = scored.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("actual")) ** 2)).alias("mean")).first()
    assert scored.count() == rows.where(test_ids).count()
    assert r["model"] <= 0.95 * r["mean"]
