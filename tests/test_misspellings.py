"""Misspelt titles against the edit distance of all pairs."""

import random

from marquee.plans.misspellings import misspelt_title_match
from marquee.schemas import FILM_COLUMNS, FILM_SCHEMA


def distance(one: str, two: str) -> int:
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_equals_all_pairs(spark):
    # Made-up titles over few letters, so that many lie close together, changed in up to three places.
    draw = random.Random(5)
    titles = sorted({"".join(draw.choices("ABé𝒳 ", k=draw.randint(5, 14))).strip() for _ in range(150)} | {"A" * 300, ""})
    folds = {}
    for title in titles:
        folds.setdefault(" ".join(title.replace("𝒳", "X").casefold().split()), title)
    spellings = set()
    for form in list(folds) * 3:
        text = list(form)
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(text))
            text[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "é", "q"])
        spellings.add("".join(text))
    expected = {}
    for spelling in spellings - set(folds):
        near = min((distance(spelling, form), title) for form, title in folds.items())
        if len(spelling) >= 8 and near[0] <= 2:
            expected[spelling] = (near[1], near[0], 2, None if spelling[0] == "q" else 7)
    film = spark.createDataFrame([tuple(title if c == "Title" else None for c in FILM_COLUMNS) for title in [*titles, *titles[:9], None]], FILM_SCHEMA)
    rows = [(s, 1, value) for s in spellings for value in (None, None if s[:1] == "q" else 7)]
    found = misspelt_title_match(spark.createDataFrame(rows, "spelling string, rows long, revenue long"), film).collect()
    assert {r.spelling: (r.film_title, r.edits, r.rows, r.revenue) for r in found} == expected
    assert len(found) == len(expected) > 50
