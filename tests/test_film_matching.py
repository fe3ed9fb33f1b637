"""Revenue per single film, title aliases and restated figures against plain-Python versions."""

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

import brute
from marquee import jobs
from marquee.functions.unicode import _title_forms
from marquee.plans.film_matching import single_film_daily_revenue, title_aliases
from marquee.plans.restatements import revenue_version_history, rows_of_changed_figures
from marquee.plans.views import revenue_tracker_view
from marquee.plans.warehouse import build_warehouse
from marquee.schemas import FILM_SCHEMA, REVENUE_SCHEMA, REVENUE_CSV_SCHEMA
from marquee.sources.raw import RawTables


def released(text):
    try:
        return dt.datetime.strptime(text or "", "%d %b %Y").date()
    except ValueError:
        return None


def one_film_each(revenues, films):
    """(date, title, imdbID, release, distributor, theaters, revenue) by trying every film of the title."""
    known = defaultdict(dict)
    for imdb, title, text in films:
        if title is not None:
            dates = known[title].setdefault(imdb, [])
            dates += [released(text)] if released(text) else []
    out = []
    for _, date, title, revenue, theaters, distributor in revenues:
        title = brute.clean(title)
        if distributor is None or title not in known:
            continue
        options = [(min(dates) if dates else None, imdb is None, imdb or "") for imdb, dates in known[title].items()]
        dated = [o for o in options if o[0]]
        past = [o for o in dated if date and o[0] <= date]
        day = max(o[0] for o in past) if past else min(o[0] for o in dated) if dated else None
        best = min((o for o in options if o[0] == day), key=lambda o: o[1:])
        out.append((date, title, None if best[1] else best[2], best[0], distributor, theaters, revenue))
    return Counter(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_row_goes_to_one_film(spark, data_root, folder):
    raw = RawTables(spark, os.path.join(data_root, folder))
    got = Counter(tuple(r) for r in single_film_daily_revenue(raw.revenues, raw.film).collect())
    films = [tuple(r) for r in raw.film.select("imdbID", "Title", "Released").collect()]
    assert got == one_film_each([tuple(r) for r in raw.revenues.collect()], films)


def film_rows(spark, rows):
    names = [f.name for f in FILM_SCHEMA]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], FILM_SCHEMA)


def test_remakes_share_revenue_by_date(spark):
    films = film_rows(spark, [
        {"Title": "Dune", "imdbID": "tt2", "Released": "05 Mar 2021"}, {"Title": "Dune", "imdbID": "tt1", "Released": "01 Jan 1984"},
        {"Title": "Dune", "imdbID": "tt0", "Released": "31 Feb 2020"}, {"Title": "Bare", "imdbID": None}, {"Title": "Bare", "imdbID": "tt9"}])
    day = dt.date
    revenues = spark.createDataFrame(
        [("a", d, t, 1, None, "North") for t, d in [("Dune", day(2021, 3, 5)), ("Dune", day(2021, 3, 4)), ("Dune", day(1950, 1, 1)),
                                                    ("Dune", None), ("Bare", None)]], REVENUE_SCHEMA)
    got = {(r["title"], r["date"]): r["imdb_id"] for r in single_film_daily_revenue(revenues, films).collect()}
    assert got == {("Dune", day(2021, 3, 5)): "tt2", ("Dune", day(2021, 3, 4)): "tt1", ("Dune", day(1950, 1, 1)): "tt1",
                   ("Dune", None): "tt1", ("Bare", None): "tt9"}


def test_edition_notes_come_off_one_by_one():
    assert _title_forms("Up  (IMAX) - Gold Edition", "Up  (IMAX) - Gold Edition") == [
        "up (imax) - gold edition", "up (imax) - gold edition", "up (imax)", "up"]
    assert _title_forms("2021", "") == ["2021"]
    assert _title_forms("Up (Part 2)", "Up (Part 2)")[-1] == "up (part 2)"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_aliases_and_what_they_add(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = RawTables(spark, data_dir)
    titles = Counter(r[0] for r in raw.film.select("Title").collect() if r[0] is not None)
    fold = lambda t: " ".join(unicodedata.normalize("NFKC", t).casefold().split())
    folded = {}
    for title in sorted(titles, reverse=True):
        folded[fold(title)] = title
    want = {}
    for _, _, title, revenue, _, distributor in raw.revenues.collect():
        if title is None or brute.clean(title) in titles:
            continue
        film = next((folded[f] for f in _title_forms(title, brute.clean(title)) if f in folded), None)
        if film:
            _, rows, total = want.get(title, (film, 0, None))
            if distributor is not None:
                rows += titles[film]
                total = total if revenue is None else (total or 0) + revenue * titles[film]
            want[title] = (film, rows, total)
    got = {r[0]: tuple(r)[1:] for r in jobs.title_alias_resolution(spark, data_dir).collect()}
    assert want and got == want
    assert title_aliases(raw.revenues.limit(0), raw.film).isEmpty()


def versions(revenues, valid):
    """Apply deliveries one after the other to the list of current versions of each id."""
    current, past = defaultdict(list), []
    for row in dict.fromkeys(revenues):
        current[row[0]].append((row, None))
    last = {}
    for file_name, number, received, *row in sorted(valid, key=lambda v: (v[2], v[0], v[1])):
        if row[0] is not None:
            last[received, row[0]] = tuple(row)
    for (received, key), row in last.items():
        if [v[0] for v in current[key]] != [row]:
            past += [(*old, since, received) for old, since in current[key]]
            current[key] = [(row, received)]
    return Counter(past + [(*row, since, None) for rows in current.values() for row, since in rows])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_follow_the_deliveries(spark, data_root, folder):
    raw = RawTables(spark, os.path.join(data_root, folder))
    valid, _ = brute.load_lines([tuple(r) for r in raw.revenue_csv.collect()])
    got = Counter(tuple(r) for r in revenue_version_history(raw.revenues, raw.revenue_csv).collect())
    assert got == versions([tuple(r) for r in raw.revenues.collect()], valid)


def test_a_repeated_figure_is_no_new_version(spark):
    # Made-up deliveries: a repeat, a change, a change back, and a repeat of one of two conflicting rows.
    rows = [("a", None, "T", 1, None, None), ("b", None, "T", 1, None, None), ("b", None, "T", 2, None, None)]
    lines = [(f"f{day}.csv", n, line, dt.datetime(2025, 1, day)) for day, texts in
             {1: ["a,,T,1,,", "b,,T,2,,"], 2: ["a,,T,5,,"], 3: ["a,,T,1,,", "b,,T,2,,"]}.items() for n, line in enumerate(texts, 2)]
    valid, _ = brute.load_lines(lines)
    got = revenue_version_history(spark.createDataFrame(rows, REVENUE_SCHEMA), spark.createDataFrame(lines, REVENUE_CSV_SCHEMA))
    found = Counter(tuple(r) for r in got.collect())
    assert found == versions(rows, valid) and sum(found.values()) == 6


def test_rows_with_an_id_of_their_own_are_not_grouped(spark):
    one, same, none, lone = ("a", None, "T", 1, None, None), ("b", None, "T", 1, "5", "D"), (None, None, "T", 1, None, None), (None, None, None, None, None, None)
    rows = [one, same, same, ("b", None, "T", 2, "5", "D"), none, none, lone, ("c", None, "T", 1, None, None)]
    lines = [("f.csv", 2, "c,,T,9,,", dt.datetime(2025, 1, 1)), ("f.csv", 3, "d,,T,9,,", dt.datetime(2025, 1, 1))]  # made up
    valid, _ = brute.load_lines(lines)
    got = revenue_version_history(spark.createDataFrame(rows, REVENUE_SCHEMA), spark.createDataFrame(lines, REVENUE_CSV_SCHEMA))
    assert Counter(tuple(r) for r in got.collect()) == versions(rows, valid)
    assert not re.search(r"Aggregate \[[^]]*\btheaters#", got._jdf.queryExecution().optimizedPlan().toString())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tracker_changes_lead_from_old_to_new(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = RawTables(spark, data_dir)
    valid, _ = brute.load_lines([tuple(r) for r in raw.revenue_csv.distinct().collect()])
    merged = spark.createDataFrame(brute.merge([tuple(r) for r in raw.revenues.collect()], valid), REVENUE_SCHEMA)
    old, new = ({(r["date"], r["title"]): (r["theaters"], r["revenue"]) for r in
                 revenue_tracker_view(build_warehouse(raw.film, rows)).collect()} for rows in (raw.revenues, merged))
    want = {}
    for key in old.keys() | new.keys():
        a, b = old.get(key, (None, None)), new.get(key, (None, None))
        if a != b:
            want[key] = (a[0], b[0], a[1], b[1], (b[1] or 0) - (a[1] or 0))
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.tracker_change_report(spark, data_dir).collect()}
    assert want and got == want


def test_only_rows_of_changed_figures_are_summed_again(spark):
    first, second = dt.date(2025, 11, 1), dt.date(2025, 11, 2)
    loaded = [
        ("a", first, "Harbor", 10, "1", "North"),
        ("b", first, "Harbor2020 Re-release", 20, "1", "South"),  # the same figure in another spelling
        ("c", second, "Harbor", 30, "1", "North"),
        ("d", None, "Quarry", 40, "1", "North"),
        (None, None, "Quarry", 50, "1", "South"),
        ("e", first, "Quarry", 60, "1", "North"),
    ]
    delivered = [("a", second, "Comet", 11, "1", "North"), ("d", None, "Quarry", 41, "1", "North")]
    touched = rows_of_changed_figures(spark.createDataFrame(loaded, REVENUE_SCHEMA), spark.createDataFrame(delivered, REVENUE_SCHEMA))
    assert sorted(r["revenue"] for r in touched.collect()) == [10, 20, 40, 50]
