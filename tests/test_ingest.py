"""Enrichment: response classification, live lookups with an injected fetcher, landing and promotion.

Every response body, title and identifier below is made up for the test.
"""

import json

from pyspark.sql import functions as F

from marquee.plans import ingest as I
from marquee.schemas import FILM_SCHEMA, RAW_SCHEMAS
from marquee.sources.raw import RawTables
from marquee.sources.store import TableStore

RESPONSES = {
    "Unlisted": json.dumps({"Title": "Unlisted", "imdbID": "tt6", "Response": "True", "Ratings": []}),
    "Orbit": json.dumps({"Title": "Orbit 2049", "imdbID": "tt4", "Response": "True"}),
    "": json.dumps({"Response": "False", "Error": "not found"}),
    "Garbled": "<html>",
    "Bare": json.dumps({"Title": "Bare"}),
}
SECRET = "k3y-made-up"


def fake_fetch(title, timeout):
    if title == "Slow":
        raise TimeoutError(f"timed out after {timeout} s calling https://lookup.invalid/?apikey={SECRET}")
    return RESPONSES[title]


def test_live_fetch_classifies_each_title(spark):
    titles = spark.createDataFrame([(t,) for t in list(RESPONSES) + ["Slow"]], "title string")
    fetched = I.fetch_live(titles, fake_fetch, concurrency=3, timeout=5.0, secrets=[SECRET]).cache()
    status = {r[0]: r[1] for r in fetched.select("requested_title", I.response_status(F.col("body"), F.col("error"))).collect()}
    assert status == {"Unlisted": "ok", "Orbit": "ok", "": "not_found", "Garbled": "malformed",
                      "Bare": "malformed", "Slow": "fetch_error"}
    error = fetched.where(F.col("requested_title") == "Slow").first()["error"]
    assert "TimeoutError" in error and SECRET not in error
    landed = I.append_films(fetched)
    assert sorted(r["Title"] for r in landed.collect()) == ["Orbit 2049", "Unlisted"]


def test_status_rules_on_odd_bodies(spark):
    bodies = [
        ('{"Response":"True","Title":"A"}', None, "ok"),
        ('{"Response":"True","Title":""}', None, "malformed"),
        ('{"Response":"True","Title":12}', None, "malformed"),
        ('{"Response":false}', None, "malformed"),
        ('{"Response":"False"}', None, "not_found"),
        ('{"Response":"True","Title":"A"', None, "malformed"),
        ("", None, "malformed"),
        (None, None, "not_found"),
        ('{"Response":"True","Title":"A"}', "HTTP 503", "fetch_error"),
        ('["Response","True"]', None, "malformed"),
    ]
    df = spark.createDataFrame([(b, e) for b, e, _ in bodies], "body string, error string")
    got = [r[0] for r in df.select(I.response_status(F.col("body"), F.col("error"))).collect()]
    assert got == [s for _, _, s in bodies]


def test_read_films_json_exact_keys(spark):
    body = json.dumps({"Title": "Été", "title": "lower", "Extra": 1, "Ratings": [{"Source": "A", "Value": "7/10"}]})
    df = spark.createDataFrame([(1, "x", None, body, None), (2, "y", None, "{oops", None)],
                               "request_id bigint, requested_title string, fetched_at timestamp, body string, error string")
    rows = I.read_films_json(df).collect()
    assert len(rows) == 1 and rows[0]["Title"] == "Été" and rows[0]["Ratings"][0]["Value"] == "7/10"


def _film(spark, rows):
    full = [tuple(r.get(c) for c in FILM_SCHEMA.fieldNames()) for r in rows]
    return spark.createDataFrame(full, FILM_SCHEMA)


def test_promote_skips_known_and_repeated_pairs(spark):
    film = _film(spark, [dict(Title="A", imdbID="tt1"), dict(Title="B", imdbID=None)])
    temp = _film(spark, [dict(Title="A", imdbID="tt1"), dict(Title="B", imdbID=None), dict(Title="C", imdbID="tt3"),
                         dict(Title="C", imdbID="tt3", Year="2001"), dict(Title=None, imdbID="tt9"),
                         dict(Title="D", imdbID=None)])
    new = I.promote_films(temp, film)
    assert sorted((r["Title"], r["imdbID"]) for r in new.collect()) == [("C", "tt3"), ("D", None)]
    again = I.promote_films(temp, film.unionByName(new))
    assert again.count() == 0


def test_ingest_pass_twice_adds_nothing_more(spark, sf001, scratch):
    raw = RawTables(spark, sf001)
    store = TableStore(spark, scratch, seeds={t: raw.path(t) for t in
                                              ["film", "film_temp", "revenues_per_day", "lookup_responses"]})
    film_before = raw.film.count()
    first = {r["status"]: r["titles"] for r in I.ingest_increment(store).collect()}
    film_after = store.read("film").count()
    assert film_after >= film_before
    pending = I.pending_titles(raw.revenues, raw.film).count()
    assert sum(first.values()) == pending
    I.ingest_increment(store)
    assert store.read("film").count() == film_after


def test_read_film_documents_from_json_files(spark, scratch):
    from marquee.sources.documents import read_film_documents
    # Made-up documents, one with a lower-case key that must not match.
    with open(f"{scratch}/docs.jsonl", "w") as fh:
        fh.write(json.dumps({"Title": "A", "imdbID": "tt1", "Ratings": [{"Source": "S", "Value": "5/10"}]}) + "\n")
        fh.write(json.dumps({"title": "b", "imdbID": "tt2"}) + "\n")
    rows = sorted(read_film_documents(spark, f"{scratch}/docs.jsonl").collect(), key=lambda r: r["imdbID"])
    assert [(r["Title"], r["imdbID"]) for r in rows] == [("A", "tt1"), (None, "tt2")]
    assert rows[0]["Ratings"][0]["Value"] == "5/10"


def test_ingest_pass_with_live_fetcher(spark, sf001, scratch):
    raw = RawTables(spark, sf001)
    store = TableStore(spark, scratch, seeds={t: raw.path(t) for t in
                                              ["film", "film_temp", "revenues_per_day", "lookup_responses"]})
    report = I.ingest_increment(store, responses=lambda titles: I.fetch_live(titles, fake_not_found, concurrency=2))
    pending = I.pending_titles(raw.revenues, raw.film).count()
    assert {r["status"]: r["titles"] for r in report.collect()} == {"not_found": pending}
    # Nothing new lands, so film grows only by documents already waiting in film_temp.
    assert store.read("film").count() == raw.film.count() + I.promote_films(raw.film_temp, raw.film).count()


def fake_not_found(title, timeout):
    # A made-up service answer: every title is unknown.
    return json.dumps({"Response": "False", "Error": "Movie not found!"})


def test_only_one_complete_document_is_accepted(spark):
    good = RESPONSES["Orbit"]
    bodies = [good, f" {good}\n", f"{good} tail", f"{good}{good}", f"{good},{good}", good[:-1], f"{good}]", f'{good},"end":1', "[1]", f"{good}}}"]
    lookups = spark.createDataFrame([(i, "Orbit", None, body, None) for i, body in enumerate(bodies)],
                                    "request_id long, requested_title string, fetched_at timestamp, body string, error string")
    assert {r["request_id"] for r in I.read_films_json(lookups).collect()} == {0, 1}
    assert {r["request_id"]: r["status"] for r in I.parse_responses(lookups).collect()} == {
        i: "ok" if i < 2 else "malformed" for i in range(len(bodies))}


def test_landed_films_are_promoted_once(spark, sf001, scratch):
    raw = RawTables(spark, sf001)
    store = TableStore(spark, scratch, seeds={t: raw.path(t) for t in RAW_SCHEMAS}, schemas=RAW_SCHEMAS)
    before = store.read("film_temp").count(), store.read("film").count()
    landed = I.land_films(store, I.fetch_metadata(I.pending_titles(raw.revenues, raw.film), raw.lookups)).count()
    added = I.promote_landed(store).count()
    assert landed > 0 and added > 0
    assert (store.read("film_temp").count(), store.read("film").count()) == (before[0] + landed, before[1] + added)
    assert I.promote_landed(store).count() == 0
