"""Predictive reports: a daily revenue forecast and a rating model.

Both select their settings on data from the training period only (earlier
seasons, or a split of the training rows) and are then refit on the whole
training period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window, functions as F

from marquee.functions import list_items, parse_int, runtime_minutes
from marquee.operators.scratch import Scratch
from marquee.plans.warehouse import Warehouse

# --------------------------------------------------------------------------
# Daily revenue forecast
# --------------------------------------------------------------------------

FORECAST_START = dt.date(2025, 10, 1)
# Candidate forecasts: a level (the last reported day, or the mean of the last
# 3 or 7 reported days) decayed by a daily factor over the days ahead.
LEVELS = (1, 3, 7)
DECAYS = (1.0, 0.995, 0.99)


def _levels(history: DataFrame) -> DataFrame:
    """Per title: date of the last reported day and the candidate levels."""
    w = Window.partitionBy("title").orderBy(F.desc("date"))
    recent = history.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max(LEVELS))
    aggs = [F.max("date").alias("last_date")]
    for k in LEVELS:
        aggs.append(F.avg(F.when(F.col("_r") <= k, F.col("revenue").cast("double"))).alias(f"level{k}"))
    return recent.groupBy("title").agg(*aggs)


def _candidate(level: int, decay: float):
    days = F.datediff("date", "last_date")
    return F.col(f"level{level}") * F.pow(F.lit(decay), days)


def _holdout_errors(daily: DataFrame, start: dt.date, days: int, pairs: list[tuple[int, float]]) -> list[float]:
    """Absolute error of each candidate over [start, start + days), fit on rows before ``start``."""
    end = start + dt.timedelta(days=days)
    fit = _levels(daily.where(F.col("date") < F.lit(start)))
    held = daily.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))).join(fit, "title")
    row = held.agg(*[
        F.coalesce(F.sum(F.abs(_candidate(k, d) - F.col("revenue"))), F.lit(0.0)).alias(f"e{i}")
        for i, (k, d) in enumerate(pairs)
    ]).first()
    return [row[f"e{i}"] for i in range(len(pairs))]


def _choose(daily: DataFrame, start: dt.date, horizon_days: int, seasons: int, margin: float) -> tuple[int, float]:
    """The (level, decay) that forecast best the same season of earlier years.

    Box office has a strong yearly cycle, so candidates are scored on the
    same calendar window in each of the ``seasons`` previous years, by their
    absolute error relative to the last-reported-value rule (level 1, no
    decay); scores are averaged. That rule is kept unless a candidate beats
    it by ``margin``.
    """
    pairs = [(k, d) for k in LEVELS for d in DECAYS]
    baseline = pairs.index((1, 1.0))
    totals = [0.0] * len(pairs)
    for back in range(1, seasons + 1):
        errors = _holdout_errors(daily, start.replace(year=start.year - back), horizon_days, pairs)
        for i, e in enumerate(errors):
            totals[i] += e / errors[baseline] if errors[baseline] else 1.0
    best = min(range(len(pairs)), key=lambda i: (totals[i], i))
    if totals[best] <= (1.0 - margin) * totals[baseline]:
        return pairs[best]
    return pairs[baseline]


def daily_revenue_forecast(wh: Warehouse, start: dt.date = FORECAST_START, horizon_days: int = 92,
                           seasons: int = 2, margin: float = 0.02) -> DataFrame:
    """Forecast of each title's daily revenue from ``start`` on, from its history before it.

    Output rows are the tracker rows from ``start`` on whose title reported
    before ``start``, with the actual revenue beside the forecast.
    """
    figures = wh.title_daily().select("title", "date", "revenue")
    daily = Scratch(figures.sparkSession, "forecast").save(figures, "daily")  # every season and level reads it again
    level, decay = _choose(daily, start, horizon_days, seasons, margin)
    fit = _levels(daily.where(F.col("date") < F.lit(start)))
    future = daily.where(F.col("date") >= F.lit(start)).join(fit, "title")
    return future.select(
        "title", "date", F.col("revenue").alias("actual"), _candidate(level, decay).alias("forecast")
    )


# --------------------------------------------------------------------------
# Rating model
# --------------------------------------------------------------------------

LABEL_SOURCE = "Film Index"
LABEL_FORMAT = "^[0-9]+(\\.[0-9]+)?/10$"
REG_PARAMS = (0.03, 0.1, 0.3, 1.0, 3.0)


def rating_label(film: DataFrame):
    """The first Film Index rating written x/10, as a DOUBLE x; NULL when there is none."""
    matches = F.filter("Ratings", lambda r: (r["Source"] == LABEL_SOURCE) & r["Value"].rlike(LABEL_FORMAT))
    first = F.get(matches, 0)
    return F.substring_index(first["Value"], "/", 1).try_cast("double")


def rating_features(film: DataFrame) -> DataFrame:
    """imdbID, title, label and model inputs: tagged list tokens plus runtime and year."""
    def tagged(col: str, tag: str):
        return F.transform(F.coalesce(list_items(col), F.array().cast("array<string>")), lambda x: F.concat(F.lit(tag), x))

    runtime = runtime_minutes("Runtime")
    # Coarse shape tokens: runtime band (20-minute steps), a missing runtime,
    # and a year written as a range (as series are).
    shape = F.array(
        F.concat(F.lit("runtime:"), F.coalesce((F.floor(runtime / 20) * 20).cast("string"), F.lit("none"))),
        F.concat(F.lit("year:"), F.when(F.col("Year").rlike("^[0-9]{4}$"), F.lit("single"))
                 .when(F.col("Year").rlike("^[0-9]{4}."), F.lit("range")).otherwise(F.lit("other"))),
    )
    tokens = F.concat(
        tagged("Genre", "genre:"), tagged("Language", "language:"), tagged("Country", "country:"), shape,
    )
    people = F.concat(tagged("Director", "person:"), tagged("Writer", "person:"), tagged("Actors", "person:"))
    return film.select(
        "imdbID", F.col("Title").alias("title"), rating_label(film).alias("label"), tokens.alias("tokens"),
        people.alias("people"),
        runtime.cast("double").alias("runtime"),
        parse_int(F.substring("Year", 1, 4)).cast("double").alias("year"),
    )


def _pipeline(reg: float, people_min_df: float = 10.0) -> Pipeline:
    return Pipeline(stages=[
        CountVectorizer(inputCol="tokens", outputCol="token_vec", minDF=2.0, binary=True),
        CountVectorizer(inputCol="people", outputCol="people_vec", minDF=people_min_df, binary=True),
        Imputer(inputCols=["runtime", "year"], outputCols=["runtime_f", "year_f"], strategy="median"),
        VectorAssembler(inputCols=["token_vec", "people_vec", "runtime_f", "year_f"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0,
                         standardization=True, maxIter=100),
    ])


def _rmse(predictions: DataFrame) -> float:
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2)))).first()[0]


def rating_from_metadata_model(film: DataFrame, test_digits: str = "01") -> DataFrame:
    """Predicted Film Index score of held-out films from their metadata.

    Test rows are labelled films whose imdbID ends in one of ``test_digits``;
    the rest of the labelled films train a ridge regression on genre,
    language, country and people tokens plus runtime and year. The ridge
    strength is chosen on a split of the training rows alone.
    """
    rows = rating_features(film).where(F.col("label").isNotNull())
    is_test = F.substring("imdbID", -1, 1).isin(*list(test_digits))
    train = rows.where(~is_test | F.col("imdbID").isNull()).cache()
    test = rows.where(is_test)
    inner_fit, inner_val = train.randomSplit([0.8, 0.2], seed=7)
    best = min(REG_PARAMS, key=lambda r: _rmse(_pipeline(r).fit(inner_fit).transform(inner_val)))
    model = _pipeline(best).fit(train)
    train.unpersist()
    scored = model.transform(test)
    return scored.select("imdbID", "title", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
