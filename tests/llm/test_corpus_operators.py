"""Operators that compare documents with each other, against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from marquee.llm import benchmark, jobs, mixing, near_copies, passages

SCHEMA = "doc_id long, text string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n):
    draw = random.Random(seed)
    return [draw.choice("abcdefghij") + draw.choice("klmnopq") + str(draw.randrange(300)) for _ in range(n)]


def plain_groups(rows):
    sets = {}
    for doc_id, text in rows:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders = defaultdict(list)
    for doc_id, own in sets.items():
        for shingle in own:
            holders[shingle].append(doc_id)
    common = Counter((a, b) for ids in holders.values() for a in ids for b in ids if a < b)
    group = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for (a, b), n in common.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {(doc_id, len(own), root(doc_id), root(doc_id) == doc_id) for doc_id, own in sets.items()}


def edited(words, seed, edits):
    draw, words = random.Random(seed), list(words)
    for place in draw.sample(range(len(words)), edits):
        words[place] = f"new{draw.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def copies(spark):
    """Made up for these tests: copies with few and many edits, so that some are only linked through others."""
    base, rows = prose(1, 120), []
    for i in range(60):
        rows.append((1000 - i, " ".join(edited(base, i, i % 9))))
    chain = prose(2, 150)
    for i in range(20):  # each differs from the last by one more word: near neighbours only
        chain = edited(chain, 100 + i, 2)
        rows.append((2000 + (i * 7) % 20, " ".join(chain).upper() if i % 3 else " ".join(chain)))
    rows += [(1, None), (2, ""), (3, " \n"), (4, "two words"), (5, "Two  WORDS"), (6, "x"), (7, " ".join(prose(3, 9000))), (8, " ".join(prose(3, 9000)))]
    return rows


def test_near_copy_groups_equal_all_pairs(spark, copies, sf01):
    found = near_copies.group_near_copies(spark.createDataFrame(copies, SCHEMA).selectExpr("*", "1 as node", "2 as bits"))
    assert set(map(tuple, found.collect())) == plain_groups(copies)
    real = [tuple(r) for r in jobs.table(spark, sf01, "documents").select("doc_id", "text").collect()]
    assert set(map(tuple, jobs.near_copy_groups(spark, sf01).collect())) == plain_groups(real)


def test_blocks_do_not_change_near_copy_groups(spark, copies, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    assert set(map(tuple, near_copies.group_near_copies(spark.createDataFrame(copies, SCHEMA)).collect())) == plain_groups(copies)


def test_near_copies_with_odd_ids(spark):
    frame = spark.createDataFrame([(None, "a b"), (None, "a b"), (5, "a b"), (5, "a b"), (9, "a b")], SCHEMA)
    assert Counter(map(tuple, near_copies.group_near_copies(frame).collect())) == Counter(
        {(None, 1, None, True): 2, (5, 1, 5, True): 2, (9, 1, 5, False): 1})
    assert near_copies.group_near_copies(frame.where("false")).count() == 0


def test_signature_estimates_similarity():
    import numpy as np

    draw = np.random.default_rng(0)
    for share in (0.2, 0.5, 0.75, 0.9):
        pool = draw.integers(0, 2**63, 4000).astype(np.uint64)
        cut = int(2000 * share * 2 / (1 + share))
        a, b = (near_copies.packed(near_copies.minima(x)) for x in (pool[:2000], pool[2000 - cut:4000 - cut]))
        equal = sum((int(x) ^ int(y)) >> s & 15 == 0 for x, y in zip(a.view(np.uint64), b.view(np.uint64)) for s in range(0, 64, 4))
        assert abs((equal / 128 - 1 / 16) / (15 / 16) - share) < near_copies.MARGIN


def plain_cuts(rows, length):
    owner = {}
    for doc_id, text in sorted(rows):
        words = words_of(text)
        for i in range(len(words) - length + 1):
            owner.setdefault(tuple(words[i:i + length]), doc_id)
    result = set()
    for doc_id, text in rows:
        words = words_of(text)
        gone = {i + k for i in range(len(words) - length + 1) if owner[tuple(words[i:i + length])] < doc_id for k in range(length)}
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        result.add((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return result


def test_repeated_passages_equal_plain_windows(spark, sf01):
    real = [tuple(r) for r in jobs.table(spark, sf01, "documents").select("doc_id", "text").collect()]
    assert set(map(tuple, jobs.repeated_passages(spark, sf01).collect())) == plain_cuts(real, 50)


@pytest.mark.parametrize("length", [3, 20, 50])
def test_cut_texts_keep_their_spacing(spark, length):
    shared, rows = prose(5, 70), [(1, None), (2, ""), (3, "  \n")]
    for i in range(12):
        rows.append((10 + i, "\n".join(prose(50 + i, 30)) + "  " + " ".join(shared[i:70 - i % 4]) + "  end\n" + "\t".join(prose(80 + i, i))))
    rows += [(40, " ".join(shared)), (41, " ".join(shared)), (42, " ".join(["same"] * 200)), (43, " ".join(["same"] * 90))]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as copy", "1 as starts", "2 as n_words", "3 as document")
    found = passages.remove_repeats(frame, length).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, hashlib.sha256(" ".join(words_of(r.text)).encode()).hexdigest()) for r in found} == plain_cuts(rows, length)
    texts = dict(rows)
    assert all(r.text == (texts[r.doc_id] or "") for r in found if not r.n_removed) and {r.copy for r in found} == {"x"}


def test_text_around_a_cut_is_left_as_it_was(spark):
    frame = spark.createDataFrame([(1, "a b c d"), (2, "x\n\ty  a b\nc d\n\nz \u00a0\n")], SCHEMA)
    assert {r.doc_id: r.text for r in passages.remove_repeats(frame, 4).collect()} == {1: "a b c d", 2: "x\n\ty  z \u00a0"}


def test_passages_with_odd_ids(spark):
    text = " ".join(prose(9, 60))
    found = passages.remove_repeats(spark.createDataFrame([(None, text), (4, text), (4, text), (5, text)], SCHEMA)).collect()
    assert Counter((r.doc_id, r.n_removed) for r in found) == Counter({(None, 0): 1, (4, 0): 2, (5, 60): 1})
    assert passages.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_benchmark_items_are_found_verbatim_and_with_other_values(spark):
    items = [
        (1, "A farmer named Tom sells 12 apples for 3.50 dollars to Anna and then Tom buys 7 more apples from the market in Leeds."),
        (2, "Which of these rivers flows through the largest number of countries before it finally reaches the sea?"),
        (3, "too short"), (4, None), (None, "which of these rivers flows through the largest number of countries"),
    ]
    filler = "it was a quiet day and nobody in the village thought much about the weather or about anything else at all. "
    documents = {
        10: filler + items[0][1] + " " + filler,
        11: filler + "A farmer named Bob sells 99 apples for 1,200 dollars to Mary and then Bob buys 5 more apples from the market in York.",
        12: filler + "A farmer named Bob sells 99 apples for 1 dollars to Mary and then Mary buys 99 more apples from the market in Bob.",
        13: filler * 3, 14: items[1][1].upper(), 15: None, 16: "", 17: "the largest number of countries", 18: "x " * 5000 + items[1][1].replace(" ", "\n"),
    }
    frame = spark.createDataFrame([*documents.items(), (10, documents[10]), (None, items[1][1])], SCHEMA).selectExpr("*", "1 as shift", "2 as item")
    found = benchmark.find_leaks(frame, spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 as window")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (11, 1), (14, 2), (18, 2)} and len(found) == 4
    changed = {r.doc_id: r.changed_slots for r in found}
    assert changed[10] == 0 and changed[11] == 7
    assert benchmark.find_leaks(frame.where("false"), spark.createDataFrame(items, "item_id long, text string")).count() == 0


def leaks_of(spark, items, documents):
    found = benchmark.find_leaks(spark.createDataFrame(list(enumerate(documents)), SCHEMA), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id): r.changed_slots for r in found.collect()}


def test_benchmark_items_are_found_at_every_offset(spark):
    # Made up for this test, as are the questions of the next two.
    items = ["What is the capital city of Australia?", "Ali has 3 cats. Ben has 5 dogs. Cleo has 2 birds. How many pets are there?",
             "Ali has 3 cats. Ben has 5 dogs. How many?", "Who wrote Hamlet?"]
    held = [items[0], items[1].replace("Ali", "Zoe").replace("Ben", "Max").replace("Cleo", "Ida").replace("3", "4").replace("5", "9"),
            "Zoe has 8 cats. Max has 6 dogs. How many?", items[3], items[0].lower()]
    documents = [" ".join(["so"] * offset) + "\n" + text + " and so on" for text in held for offset in range(7)]
    found = leaks_of(spark, items, [*documents, "Who wrote it? Hamlet.", "Max is here."])
    assert {(7 * k + offset, k % 4) for k in range(5) for offset in range(7)} == set(found)


def test_words_before_a_benchmark_item_do_not_matter(spark):
    item = "A farmer named Tom sells 12 apples for 3.50 dollars to Anna and then Tom buys 7 more apples from the market in Leeds."
    before = ["We all like JavaScript here. ", "They asked McDonald, a PhD, on YouTube: ", "5 # @ % "]
    assert leaks_of(spark, [item], [text + item for text in before]) == {(i, 0): 0 for i in range(3)}


def test_benchmark_items_of_mostly_numbers_are_found_word_for_word(spark):
    item = "What number comes next in the series 2, 3, 5, 8, 12, 17, 23, 30, 38?"
    other = "What number comes next in the series 1, 4, 6, 9, 13, 18, 24, 31, 39?"
    assert leaks_of(spark, [item], ["Try this. " + item, "Try this. " + other]) == {(0, 0): 0}


def test_common_phrases_are_no_leaks(spark):
    # Made up for this test: long items that share phrases of up to twelve words with unrelated texts.
    phrases = ["that at the end of the day the", "it is one of the most important things that we have to", "on the other hand there are some who say that"]
    items = [" ".join([phrase, *re.sub(r"\d", "", " ".join(prose(400 + i, 100))).split()]) for i, phrase in enumerate(phrases)]
    texts = [" ".join([*re.sub(r"\d", "", " ".join(prose(500 + i, 60))).split(), phrase, "rest"]) for i in range(9) for phrase in phrases]
    passage = " ".join(items[0].split()[20:45])
    assert set(leaks_of(spark, items, [*texts, "So: " + passage])) == {(len(texts), 0)}


def test_lists_of_any_length_can_be_searched(spark):
    numbers = list(map(str, range(300_000)))
    item = "What number comes next in the series 2, 3, 5, 8, 12, 17, 23, 30, 38?"
    assert leaks_of(spark, [item], [",".join(numbers), " ".join(numbers), ", ".join(numbers[:50_000]) + ". " + item]) == {(2, 0): 0}


def test_benchmark_leaks_equal_plain_search(spark, sf01):
    def letters(text):
        return " " + " ".join(re.findall(r"[^\W\d_]+|\d+", (text or "").lower())) + " "

    items = [(r.item_id, letters(r.text)) for r in jobs.table(spark, sf01, "benchmark").collect()]
    whole = {(r.doc_id, i) for r in jobs.table(spark, sf01, "documents").collect() for i, item in items if item in letters(r.text)}
    found = jobs.benchmark_leaks(spark, sf01).collect()
    assert whole <= {(r.doc_id, r.item_id) for r in found} and whole
    assert all(2 * r.matched > r.item_words for r in found)


def test_poisson_steps_invert_the_distribution():
    for mean in (0.01, 0.7, 3.0, 900.0):
        steps = mixing.poisson_steps(mean)
        draws = [(k + 0.5) / 20000 for k in range(20000)]
        import bisect

        counts = [bisect.bisect_right(steps, u) for u in draws]
        assert abs(sum(counts) / len(counts) - mean) < 0.01 * mean + 0.001
        assert math.isclose(steps[0], math.exp(-mean), rel_tol=1e-9, abs_tol=1e-300) or mean > 700
    assert mixing.poisson_steps(0.0) == [] and mixing.poisson_steps(float("nan")) == []


def test_mixture_reaches_its_weights(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else None, i) for i in range(20000)] + [(-1, None, "big", 0), (-2, "y", "rare", 0), (None, "z", "rare", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, copy_number int").selectExpr("*", "'a' as draw", "1 as steps", "2 as rate")
    mixed = mixing.mix(frame, {"big": 1, None: 3}, seed=4)
    assert mixed.columns == ["doc_id", "text", "source", "draw", "steps", "rate", "copy_number"]
    found = mixed.collect()
    sizes = Counter(r.source for r in found)
    assert abs(sizes["big"] - 5000) < 350 and abs(sizes[None] - 15000) < 600 and "rare" not in sizes
    assert Counter(map(tuple, found)) == Counter(map(tuple, mixing.mix(frame, {"big": 1, None: 3}, seed=4).collect()))
    order = [r.doc_id for r in found]
    assert sum(a < b for a, b in zip(order, order[1:])) < 0.6 * len(order)
    assert mixing.mix(frame.where("false")).count() == 0
    assert {r.source for r in mixing.mix(frame).select("source").distinct().collect()} >= {"big", None}


def test_pipeline_stages_take_effect(spark, sf001):
    original = jobs.table(spark, sf001, "documents")
    clean = [(5000 + i, " ".join(prose(200 + i, 80)), "en", "new", 500) for i in range(5)]
    copy = (6000, clean[0][1], "en", "new", 500)
    item = jobs.table(spark, sf001, "benchmark").first()["text"]
    leak = (6001, " ".join(prose(300, 30)) + " " + item, "en", "new", 500)
    docs = original.unionByName(spark.createDataFrame([*clean, copy, leak, (6002, "12 34", None, None, None), (6003, None, None, None, None)], original.schema))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.schema.simpleString() == original.schema.simpleString()
    kept = {r.doc_id for r in docs.collect()}
    assert {row[0] for row in clean} <= kept and not kept & {6000, 6001, 6002, 6003}
    assert corpus_pipeline.run(spark, sf001).columns == [*original.columns, "copy_number"]
    nothing = original.where("false")
    assert all(stage(spark, nothing, sf001).count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_pipeline_keeps_columns_named_like_its_own(spark, sf001):
    extra = {"score": "cast(doc_id as double) / 7", "lang_pred": "'given'", "n_words": "-doc_id", "n_removed": "5", "document": "source", "node": "lang"}
    docs = jobs.table(spark, sf001, "documents").selectExpr("*", *[f"{value} as {name}" for name, value in extra.items()])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
    kept = corpus_pipeline.STAGES[-1][1](spark, docs, sf001).collect()
    assert kept and all((r.score, r.lang_pred, r.n_words, r.n_removed, r.document) == (r.doc_id / 7, "given", -r.doc_id, 5, r.source) for r in kept)


def test_language_stage_fills_in_missing_languages(spark, sf001):
    docs = jobs.table(spark, sf001, "documents")
    lang, text = docs.where("lang is not null and n_chars > 500").select("lang", "text").first()
    # Made up for this test: a text that lost its language, and one without a letter.
    more = docs.unionByName(spark.createDataFrame([(7000, text, None, "new", 500), (7001, "12 34", None, "new", 5)], docs.schema))
    filled = {r.doc_id: r.lang for r in corpus_pipeline.known_language(spark, more, sf001).collect()}
    assert filled[7000] == lang and 7001 not in filled and None not in filled.values()
    unlabelled = more.selectExpr("doc_id", "text", "cast(null as string) as lang", "source", "n_chars")
    kept = corpus_pipeline.known_language(spark, unlabelled, sf001).collect()
    assert {r.doc_id for r in kept} == set(filled) and {r.lang for r in kept} == {None}
