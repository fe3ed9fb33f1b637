"""A hand-made warehouse: five films and ten revenue rows, expected results worked out by hand.

All titles, names and figures are made up for the test.
"""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.plans import ingest as I
from marquee.plans import views as V
from marquee.plans import warehouse as W
from marquee.schemas import FILM_SCHEMA, REVENUE_SCHEMA

FILMS = [
    dict(imdbID="tt1", Title="Harbor", Year="1999", Runtime="120 min", Genre="Drama, Crime", Director="Ana Roe",
         Writer="Ana Roe, Bo Lin", Actors="Cy Dunn, Di Park", Language="English, French", Country="Ireland, France",
         BoxOffice="$1,200,000", Response="True",
         Ratings=[("A", "9.7/10"), ("B", "52%"), ("D", "B+")]),
    dict(imdbID="tt2", Title="Echo", Year="1984", Runtime="95 min", Genre="Drama", Director="Bo Lin",
         Writer="Bo Lin (story)", Actors="Cy Dunn", Language="English", Country="Ireland", BoxOffice="N/A",
         Response="True", Ratings=[("A", "8.0/10"), ("C", "75/100")]),
    dict(imdbID="tt3", Title="Echo", Year="2021", Runtime="101 min", Genre="Drama, Comedy", Director="Ana Roe",
         Writer="N/A", Actors="Di Park", Language="English", Country="Canada", BoxOffice="$500", Response="True",
         Ratings=[("A", "6/10")]),
    dict(imdbID="tt4", Title="Orbit 2049", Year="2017", Runtime="N/A", Genre="Sci-Fi", Director="N/A",
         Actors="Cy Dunn, Cy Dunn", Country="Canada", Response="True", Ratings=[("A", "N/A")]),
    dict(imdbID="tt5", Title="Quiet", Year="2011–2014", Runtime="1 h 30 min", Genre="N/A", Actors="Ed Voss",
         Language="Polish", Country="Poland", Response="True", Ratings=[]),
]
D = dt.date
REVENUES = [
    ("r1", D(2020, 1, 1), "Harbor", 100, "10", "North"),
    ("r2", D(2020, 1, 2), "Harbor", 50, "12.0", "North"),
    ("r3", D(2020, 1, 2), "Harbor2020 Re-release", 25, "5", "South"),
    ("r4", D(2020, 1, 3), "Harbor", 999, "7", None),
    ("r5", D(2020, 1, 1), "Echo", 40, "2", "East, Inc."),
    ("r6", D(2020, 1, 2), "Echo", None, "3", "East, Inc."),
    ("r7", D(2020, 1, 1), "Orbit 2049", 70, "4", "North"),
    ("r8", D(2020, 1, 1), "1848", 60, "3", "South"),
    ("r9", D(2020, 1, 1), "Quiet", None, None, "South"),
    ("r10", D(2020, 1, 1), "Unlisted", 5, "-", "South"),
]


def film_rows():
    rows = []
    for f in FILMS:
        rows.append(tuple(f.get(c) if c != "Ratings" else [tuple(r) for r in f["Ratings"]] for c in FILM_SCHEMA.fieldNames()))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    film = spark.createDataFrame(film_rows(), FILM_SCHEMA)
    revenues = spark.createDataFrame(REVENUES, REVENUE_SCHEMA)
    return film, revenues, W.build_warehouse(film, revenues)


def as_set(df):
    return Counter(tuple(r) for r in df.collect())


def test_table_sizes(golden):
    _, _, wh = golden
    sizes = {name: df.count() for name, df in wh.tables().items()}
    assert sizes == {"dim_film": 5, "dim_genre": 5, "film_genre": 10, "dim_person": 7, "dim_director": 6,
                     "dim_actor": 9, "dim_writer": 6, "dim_distributor": 4, "fact_daily_revenue": 8, "fact_rating": 10}
    assert wh.fact_daily_revenue.groupBy().sum("revenue").first()[0] == 255


def test_pending_titles(golden):
    film, revenues, _ = golden
    assert as_set(I.pending_titles(revenues, film)) == Counter([("",), ("Orbit",), ("Unlisted",)])


def test_views(golden):
    _, _, wh = golden
    assert as_set(V.revenue_for_genre(wh)) == Counter([("Drama", 335), ("Crime", 175), ("Comedy", 80), ("N/A", None)])
    assert [r[0] for r in V.revenue_for_genre(wh).collect()] == ["Drama", "Crime", "Comedy", "N/A"]
    assert as_set(V.film_country_view(wh)) == Counter([
        ("Harbor", "Ireland", 175), ("Harbor", "France", 175), ("Echo", "Ireland", 40), ("Echo", "Canada", 40),
        ("Quiet", "Poland", None)])
    assert as_set(V.film_genres_view(wh)) == Counter([
        ("Harbor", "Crime, Drama"), ("Echo", "Comedy, Comedy, Drama, Drama, Drama, Drama"), ("Orbit 2049", "Sci-Fi"),
        ("Quiet", "N/A")])
    assert as_set(V.film_performance_overview(wh)) == Counter([
        ("Harbor", 7.5, 3, 1200000, 5, 10), ("Echo", 7.2, 3, None, 3, 3), ("Echo", 7.2, 3, 500, 3, 3)])
    assert as_set(V.revenue_tracker_view(wh)) == Counter([
        (D(2020, 1, 1), "Harbor", 10, 100), (D(2020, 1, 2), "Harbor", 5, 75), (D(2020, 1, 1), "Echo", 4, 80),
        (D(2020, 1, 2), "Echo", 6, 0), (D(2020, 1, 1), "Quiet", 0, 0)])
    assert as_set(V.writer_film_revenue_view(wh)) == Counter([
        ("Harbor", "Ana Roe", 175), ("Harbor", "Bo Lin", 175), ("Echo", "Bo Lin (story)", 80), ("Echo", "N/A", 80)])
    ratings = as_set(V.person_title_rating_view(wh))
    assert ratings[("Ana Roe", "Harbor", 7.5)] == 1 and ratings[("Cy Dunn", "Orbit 2049", None)] == 1
    assert sum(ratings.values()) == 12


def test_every_credit_has_its_earnings_and_rating(golden):
    from marquee.plans.analytics import person_revenue_impact

    credits = {
        ("Harbor", 175, 7.5): [("director", "Ana Roe"), ("writer", "Ana Roe"), ("writer", "Bo Lin"), ("actor", "Cy Dunn"), ("actor", "Di Park")],
        ("Echo", 80, 7.2): [("director", "Bo Lin"), ("director", "Ana Roe"), ("writer", "Bo Lin (story)"), ("writer", "N/A"), ("actor", "Cy Dunn"), ("actor", "Di Park")],
        ("Quiet", None, None): [("actor", "Ed Voss")],
    }
    assert as_set(person_revenue_impact(golden[2])) == Counter([
        (role, name, title, revenue, rating) for (title, revenue, rating), people in credits.items() for role, name in people])


def test_lazy_and_saved_warehouse_agree(golden):
    film, revenues, wh = golden
    saved = W.Warehouse(**{t: df.cache() for t, df in wh.tables().items()})
    for name, view in V.VIEWS.items():
        assert as_set(view(wh)) == as_set(view(saved)), name


def test_keys_are_stable_across_builds(golden):
    film, revenues, wh = golden
    again = W.build_warehouse(film, revenues)
    for name in W.TABLES:
        assert as_set(getattr(wh, name)) == as_set(getattr(again, name)), name


def test_integrity_check_finds_broken_keys(golden, spark):
    from marquee.plans.quality import warehouse_integrity_check

    _, _, wh = golden
    tables = {t: df for t, df in wh.tables().items()}
    # A made-up dangling key and a duplicated genre row.
    tables["film_genre"] = tables["film_genre"].unionByName(
        spark.createDataFrame([("no-such-film", "no-such-genre")], "dim_film_id string, dim_genre_id string"))
    tables["dim_genre"] = tables["dim_genre"].unionByName(tables["dim_genre"].limit(1))
    got = {r[0]: r[1] for r in warehouse_integrity_check(W.Warehouse(**tables)).collect()}
    assert got["orphan:film_genre.dim_film_id"] == 1 and got["orphan:film_genre.dim_genre_id"] == 1
    assert got["unique:dim_genre"] == 2
    assert sum(got.values()) == 4 and len(got) == 15


def test_undated_figures_have_no_month(spark):
    from marquee.plans.analytics import top_titles_per_month

    film = spark.createDataFrame([("Harbor",)], "Title string")
    film = film.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in FILM_SCHEMA.fields if f.name != "Title"])
    revenues = spark.createDataFrame([("1", D(2020, 1, 1), "Harbor", 5, "1", "North"), ("2", None, "Harbor", 7, "1", "North")],
                                     "id string, date date, title string, revenue long, theaters string, distributor string")
    assert as_set(top_titles_per_month(W.build_warehouse(film, revenues))) == Counter([(D(2020, 1, 1), 1, "Harbor", 5)])
