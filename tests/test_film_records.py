"""Film records, namesakes, release runs and stored tracker files against plain Python over the same tables."""

import os
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from marquee import jobs
from marquee.plans import tracker_files as TF
from marquee.plans.film_records import namesake_groups
from marquee.schemas import FILM_COLUMNS, FILM_SCHEMA

FOLDERS = ["sf0.001", "odd"]


def last_if_null(*values) -> tuple:
    return tuple(x for value in values for x in (value is None, value or ""))


def people_of(row) -> set[str]:
    people = set()
    for name in ",".join(x or "" for x in (row.Director, row.Writer, row.Actors)).split(","):
        name = name.strip()
        while name.endswith(")") and "(" in name:
            name = name[:name.rindex("(")].strip()
        if name not in ("", "N/A"):
            people.add(name)
    return people


def namesakes(films: dict) -> set:
    found = set()
    for name in set().union(*films.values()):
        groups: list[tuple[list, set]] = []
        for key in (key for key, people in films.items() if name in people):
            others = films[key] - {name}
            linked = [group for group in groups if group[1] & others]
            groups = [group for group in groups if not group[1] & others]
            groups.append(([key] + [k for keys, _ in linked for k in keys], others.union(*(people for _, people in linked))))
        groups.sort(key=lambda group: min(last_if_null(*key) for key in group[0]))
        found |= {(name, *key, i + 1, len(groups)) for i, (keys, _) in enumerate(groups) for key in keys}
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_namesakes_equal_pairwise_linking(spark, data_root, folder):
    films = defaultdict(set)
    for row in jobs.raw_tables(spark, os.path.join(data_root, folder)).film.collect():
        films[row.imdbID, row.Title] |= people_of(row)
    found = [tuple(row) for row in jobs.namesake_groups(spark, os.path.join(data_root, folder)).collect()]
    assert len(found) == len(set(found)) and set(found) == namesakes(films)


def test_namesakes_are_told_apart_and_one_person_stays_whole(spark):
    # Made-up films. Ann works with Bo, Bo's film leads on to Cy; her films with Di belong to someone else.
    casts = {("1", "A"): "Ann, Bo", ("2", "B"): "Ann (voice), Bo, Cy", ("3", "C"): "Cy,Ann", (None, "D"): "Ann, Di", (None, None): "Ann, Di, N/A, "}
    rows = [tuple({"imdbID": key[0], "Title": key[1], "Actors": cast}.get(c) for c in FILM_COLUMNS) for key, cast in casts.items()]
    found = namesake_groups(spark.createDataFrame(rows + rows[:1], FILM_SCHEMA)).where("name = 'Ann'").collect()
    assert {(r.imdb_id, r.title): (r.person, r.people) for r in found} == {
        ("1", "A"): (1, 2), ("2", "B"): (1, 2), ("3", "C"): (1, 2), (None, "D"): (2, 2), (None, None): (2, 2)}
    assert len(found) == 5 and namesake_groups(spark.createDataFrame([], FILM_SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_release_runs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    figures = defaultdict(Counter)
    for row in jobs.single_film_daily_revenue(spark, data_dir).where("date is not null").collect():
        figures[row.imdb_id, row.title][row.date] += row.revenue or 0
    expected = set()
    for key, days in figures.items():
        runs = []
        for day in sorted(days):
            if not runs or (day - runs[-1][-1]).days > 28:
                runs.append([])
            runs[-1].append(day)
        for i, run in enumerate(runs):
            opening = sum(days[day] for day in run if day <= run[0] + timedelta(2))
            total = sum(days[day] for day in run)
            expected.add((*key, i + 1, run[0], run[-1], len(run), opening, total, total / opening if opening else None))
    found = [tuple(row) for row in jobs.film_release_runs(spark, data_dir).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and found


def merged(copies: list) -> dict:
    record = {"copies": len(copies)}
    for name in FILM_COLUMNS:
        best = None
        for row in copies:
            value, votes = row[name], (row.imdbVotes or "").replace(",", "").strip()
            if not value or value == "N/A" or (isinstance(value, str) and not value.strip() and name not in ("imdbID", "Title")):
                continue
            order = [last for item in value for part in item for last in (part is not None, part or "")] if name == "Ratings" else value
            rank = (-int(votes) if votes.isascii() and votes.isdigit() else 1, order)
            if best is None or rank < best[0]:
                best = rank, value
        record[name] = best and best[1]
    return record


@pytest.mark.parametrize("folder", FOLDERS)
def test_master_records(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    copies = defaultdict(list)
    for row in jobs.raw_tables(spark, data_dir).film.collect():
        copies[row.imdbID, row.Title].append(row)
    found = jobs.film_master_records(spark, data_dir, scratch).collect()
    assert len(found) == len(copies)
    for row in found:
        key = (row.imdbID, row.Title)
        assert row.asDict() == merged(copies[key]) | dict(zip(("imdbID", "Title"), key))
    saved = jobs.raw_store(spark, data_dir, "any", scratch).read("film")
    assert saved.columns == FILM_COLUMNS and saved.count() == len(copies)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tracker_files_hold_the_tracker_and_few_of_them_hold_a_title_or_date(spark, data_root, scratch, folder):
    wh = jobs.warehouse(spark, os.path.join(data_root, folder))
    stored = TF.store_tracker(wh, f"{scratch}/tracker")
    tracker = [tuple(row) for row in jobs.revenue_tracker_view(spark, os.path.join(data_root, folder)).collect()]
    assert Counter(tuple(row) for row in stored.select("date", "title", "theaters", "revenue").collect()) == Counter(tracker)
    files = TF.stored_file_report(stored).collect()
    assert len(files) <= 256 and sum(f.rows for f in files) == len(tracker) and len({f.file_name for f in files}) == len(files)
    if folder == "odd":
        return
    for column, low, high in ((0, "min_date", "max_date"), (1, "min_title", "max_title")):
        values = {row[column] for row in tracker} - {None}
        opened = sum(f.rows for value in values for f in files if f[low] is not None and f[low] <= value <= f[high])
        assert opened / len(values) <= len(tracker) / 4
