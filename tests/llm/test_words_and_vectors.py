"""Token alignment, spelling variants and vector search, against plain Python."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import alignment, jobs, nearest, spelling

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up for these tests: texts at the edges of what the tokenizers give back.
ODD_TEXTS = [
    None, "", " ", "\n\n\t", "one", "a\n b", "a\n  b", "a \n b", "▁a", "x ", "a\r\nb;\rc {\r\r", "　a b  c\x1c!\x1cd !\x1c?\x85\x0b\x0c x",
    "<s>a</s><|endoftext|> <0x0A>", "naïve 漢字 😀👍🏽 é́ ﬁ ½", "y" * 5000, "\x00a\x01", "it's  we'll\n\n  x", "  lead", "a\t\tb\t c", "'s''s '", "one", "one"]


def plain_alignment(rows):
    """Expected row of every document; pairs are counted over all of them."""
    tools, encoder = alignment.Aligner(*FILES), Tokenizer.from_file(FILES[0])
    encoder.encode_special_tokens = True
    counts, parts = Counter(), {}
    for doc_id, text in rows:
        parts[doc_id] = None
        if not text:
            continue
        sides = []
        for ids, data in ((encoder.encode(" " + text, add_special_tokens=False).ids, tools.a_bytes), (tools.b.encode(text), tools.b_bytes)):
            ends = np.cumsum([len(data[i]) for i in ids]).tolist()
            sides.append((b"".join(data[i] for i in ids), [(i, end - len(data[i]), end) for i, end in zip(ids, ends)]))
        if any(data != (" " + text).encode() for data, _ in sides):
            continue
        (_, a), (_, b) = sides
        common = sorted({end for *_, end in a} & {end for *_, end in b})
        sizes, groups, links = (len(a), len(b)), [], []
        for end in common:
            own = [[side.pop(0) for _ in range(next(n for n, x in enumerate(side, 1) if x[2] == end))] for side in (a, b)]
            groups.append("|".join(",".join(str(i) for i, *_ in side) for side in own))
            links += [(i, j) for i, i_start, i_end in own[0] for j, j_start, j_end in own[1] if i_start < j_end and j_start < i_end]
        counts.update(links)
        parts[doc_id] = *sizes, len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return {(doc_id, 0, 0, 0, 0, 0, 0, "") if part is None else (
        doc_id, *part[:3], len(part[3]), sum(counts[link] == best[link[1]] for link in part[3]), sum(counts[link] for link in part[3]), part[4])
        for doc_id, part in parts.items()}


@pytest.mark.parametrize("part_links", [alignment.PART_LINKS, 300])
def test_token_alignment_equals_whole_texts(spark, data_root, monkeypatch, part_links):
    monkeypatch.setattr(alignment, "PART_LINKS", part_links)
    documents = jobs.table(spark, os.path.join(data_root, "sf0.001"), "documents").select("doc_id", "text")
    documents = documents.union(spark.createDataFrame([(2**40 + i, text) for i, text in enumerate(ODD_TEXTS)], documents.schema))
    found = alignment.align_tokens(documents.selectExpr("*", "1 as part", "'x' as pairs", "2 as n_a"), *FILES)
    assert set(map(tuple, found.collect())) == plain_alignment([tuple(row) for row in documents.collect()])
    assert alignment.align_tokens(documents.where("false"), *FILES).count() == 0


def plain_variants(words, min_letters=5, min_count=3):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_letters and n >= min_count}
    holes, near = defaultdict(set), defaultdict(set)
    for w in counts:
        for i in range(len(w)):
            holes[w[:i], w[i + 1:]].add(w)
    for w in counts:
        for i in range(len(w)):
            near[w] |= holes[w[:i], w[i + 1:]] - {w}
            if (shorter := w[:i] + w[i + 1:]) in counts:
                near[w].add(shorter)
                near[shorter].add(w)
    first = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in first.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_spelling_variants_equal_all_pairs(spark):
    # Made up for this test: runs of one letter, words around the greatest length of the trie, edits at every place, chains of forms.
    draw = random.Random(5)
    words = [letter * n for letter in "az" for n in range(1, 70) for _ in range(3)] + ["chain" + "s" * k for k in range(6) for _ in range(3 * 2**k)]
    for length in (5, 6, 9, *range(spelling.LONGEST - 2, spelling.LONGEST + 3), 400):
        base = "".join(draw.choice("abcéÿß") for _ in range(length))
        some = [base] + [base[:i] + new + base[i + cut:] for i in sorted({0, 1, length // 2 - 1, length // 2, length // 2 + 1, length - 1, length})
                         for new in ("", "a", "q") for cut in (0, 1)]
        words += [word for word in some for _ in range(draw.randrange(2, 30))]
    frame = spark.createDataFrame([(word, 1, "x") for word in [None, "", *words]], "word string, n int, node string")
    assert set(map(tuple, spelling.group_variants(frame).collect())) == plain_variants(words)
    assert spelling.group_variants(frame.where("false")).count() == 0
    assert spelling.group_variants(frame.where("length(word) > 50")).count() == len({w for w in words if len(w) > 50 and words.count(w) > 2})


def test_words_of_texts(spark):
    rows = [(1, "Don't say NAÏVE, Straße×2"), (2, None), (3, ""), (None, "Łódź")]
    found = spelling.text_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(row) for row in found] == [(1, "don"), (1, "t"), (1, "say"), (1, "naÏve"), (1, "straße×"), (None, "ód")]


def plain_products(rows, queries, k, scale):
    def whole(some):
        return {(i, tuple(math.floor(scale * x) for x in v)) for i, v in some
                if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}

    expected = set()
    for query_id, query in whole(queries):
        scores = sorted((-sum(x * y for x, y in zip(query, v)), i) for i, v in whole(rows) if i != query_id)[:k]
        expected |= {(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    return expected


def test_vector_search_equals_all_pairs(spark, monkeypatch):
    # Made up for this test: clusters, many equal vectors, other lengths, and components that no vector may have.
    for name, value in {"TREE": 60, "PAGE": 8, "FANOUT": 3, "BLOCK": 7, "PIVOTS": 4}.items():
        monkeypatch.setattr(nearest, name, value)
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(5)] for _ in range(4)]
    rows = [(i, [c + draw.gauss(0, 0.2) for c in draw.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, [0.5] * 5) for i in range(150)] + [(2000, [1.0]), (2001, []), (2002, [0.0] * 5), (2003, [-3.0, 2.0, 1.0, 0.0, 0.0, 9.0])]
    rows += [(None, [1.0] * 5), (3000, None), (3001, [None] * 5), (3002, [math.nan] * 5), (3003, [math.inf] + [0.0] * 4), (5, rows[5][1])]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, tree int, vector string")
    queries = frame.where("vec_id % 20 = 0 or vec_id > 1990 or vec_id is null")
    expected = plain_products(rows, [(i, v) for i, v in rows if i is None or i % 20 == 0 or i > 1990], 4, 64)
    assert set(map(tuple, nearest.highest_products(frame, queries, 4, 64).collect())) == expected
    assert nearest.highest_products(frame.where("false"), queries).count() == 0
    assert nearest.highest_products(frame, queries.where("false")).count() == 0
    assert nearest.highest_products(frame.where("vec_id < 3"), frame.where("vec_id = 0")).count() == 2
