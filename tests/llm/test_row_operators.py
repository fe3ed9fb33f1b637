"""Operators that judge each text on its own, against plain Python or the tokenizer itself."""

import os
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from marquee.llm import jobs, language, licences, quality, rules, tokens, urls

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made up for these tests: texts at the edges of what the operators accept.
ODD_TEXTS = [
    None, "", " ", "\n\n\t", "one", "it's  we'll\n\n  x", "a<|endoftext|>b <|endoftext|>", "naïve café 漢字 かな 😀👍🏽",
    " no break　space\u0085", "'s''s '", "1,234.50 x²½ Ⅷ", "tab\tend \r\n", "_under_score__", "word " * 3000, "y" * 5000,
    "\u0000\u0001 control", "All rights reserved.", "same same same same", "ǅ ß İ",
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None, None) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id", "en", "a"), (3, "again", "en", "a"), (3, "again", "en", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "1 as n_words", "'x' as row", "2 as score", "3 as line")


def empty(frame):
    return frame.where("false")


def test_token_counts_equal_the_tokenizer(spark, odd, sf01):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    documents = jobs.table(spark, sf01, "documents").select("doc_id", "text").unionByName(odd.select("doc_id", "text"))
    rows = documents.collect()
    encoded = tokenizer.encode_batch([row.text or "" for row in rows], add_special_tokens=False)
    expected = Counter((row.doc_id, len((row.text or "").encode()), len(e.ids), len(e.ids) > 512) for row, e in zip(rows, encoded))
    assert Counter(map(tuple, tokens.count_tokens(documents, TOKENIZER).collect())) == expected
    assert tokens.count_tokens(empty(odd), TOKENIZER).count() == 0


def test_language_on_held_out_documents(spark, sf01, odd):
    found = jobs.languages(spark, sf01).join(jobs.table(spark, sf01, "documents"), "doc_id").where("held_out and n_chars > 40")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    model = language.train(jobs.table(spark, sf01, "documents"))
    rows = language.identify(odd, model).collect()
    assert len(rows) == odd.count() and all(0 <= row.score <= 1 for row in rows)
    letters = {i: bool(text) and any(c.isalpha() for c in text) for i, text in enumerate(ODD_TEXTS)}
    assert all((row.lang_pred == "und") != letters[row.doc_id] for row in rows if row.doc_id not in (None, 3))
    assert {row.lang_pred for row in language.identify(odd, language.train(empty(odd))).collect()} == {"und"}


# Made up for this test: a few sentences in each language, the last of which is not learned.
SENTENCES = {
    "en": ["The old house stood at the end of the road.", "We went there every summer with our friends.", "Nobody knew who had built it or when.", "In the evening they sat there and told stories about the sea."],
    "de": ["Das alte Haus stand am Ende der Straße.", "Wir fuhren jeden Sommer mit unseren Freunden dorthin.", "Niemand wusste, wer es gebaut hatte.", "Am Abend saßen sie dort und erzählten Geschichten über das Meer."],
    "es": ["La casa vieja estaba al final del camino.", "Íbamos allí todos los veranos con nuestros amigos.", "Nadie sabía quién la había construido.", "Por la tarde se sentaban allí y contaban historias sobre el mar."],
    "ru": ["Старый дом стоял в конце дороги.", "Мы ездили туда каждое лето с друзьями.", "Никто не знал, кто его построил.", "Вечером они сидели там и рассказывали истории о море."],
    "uk": ["Старий будинок стояв у кінці дороги.", "Ми їздили туди кожного літа з друзями.", "Ніхто не знав, хто його збудував.", "Увечері вони сиділи там і розповідали історії про море."],
    "el": ["Το παλιό σπίτι ήταν στο τέλος του δρόμου.", "Πηγαίναμε εκεί κάθε καλοκαίρι με τους φίλους μας.", "Κανείς δεν ήξερε ποιος το έχτισε.", "Το βράδυ κάθονταν εκεί και έλεγαν ιστορίες για τη θάλασσα."],
    "ar": ["كان البيت القديم في نهاية الطريق.", "كنا نذهب إلى هناك كل صيف مع أصدقائنا.", "لم يعرف أحد من بناه.", "في المساء كانوا يجلسون هناك ويحكون قصصا عن البحر."],
    "fa": ["خانه قدیمی در انتهای جاده بود.", "هر تابستان با دوستانمان به آنجا می‌رفتیم.", "هیچ کس نمی‌دانست چه کسی آن را ساخته است.", "عصرها آنجا می‌نشستند و درباره دریا داستان می‌گفتند."],
    "ja": ["古い家は道の終わりにありました。", "私たちは毎年の夏に友達とそこへ行きました。", "誰がそれを建てたのか誰も知りませんでした。", "夕方になると彼らはそこに座って海の話をしました。"],
    "zh": ["老房子在路的尽头。", "我们每年夏天都和朋友们一起去那里。", "没有人知道是谁建造了它。", "晚上他们坐在那里讲关于大海的故事。"],
}


def test_languages_in_six_scripts(spark):
    learned = [(lang, text) for lang, texts in SENTENCES.items() for text in texts[:3]]
    # Close relatives take more than three sentences to tell apart.
    learned += [("ru", text) for text in ("Утром дети играли на берегу и собирали камни.", "Потом они возвращались домой и ели горячий суп.",
                                          "Бабушка говорила, что раньше здесь жили рыбаки.", "Зимой дорога была закрыта из-за снега.")]
    learned += [("uk", text) for text in ("Вранці діти гралися на березі й збирали каміння.", "Потім вони поверталися додому і їли гарячий суп.",
                                          "Бабуся казала, що раніше тут жили рибалки.", "Взимку дорога була закрита через сніг.")]
    model = language.train(spark.createDataFrame(learned, "lang string, text string"))
    held_out = spark.createDataFrame([(lang, texts[3]) for lang, texts in SENTENCES.items()], "lang string, text string")
    assert {r.lang: r.lang_pred for r in language.identify(held_out, model).collect()} == {lang: lang for lang in SENTENCES}


def plain_phrases(text, sample):
    """Number of greedy longest matches of a text in a sample."""
    count, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in sample:
            size += 1
        at, count = at + size, count + 1
    return count


def test_phrases_equal_plain_search():
    for lang, sample in ((lang, "\n".join(texts[:3]).lower()) for lang, texts in SENTENCES.items()):
        alphabet, codes = language._alphabet(sample)
        table = language.automaton(alphabet[language._characters(sample)], codes)

        def same(text):
            """The text with all characters alike that share a code."""
            return "".join(map(chr, alphabet[language._characters(text)] + 64))

        for text in (texts[3].lower() for texts in SENTENCES.values()):
            assert language.phrases(alphabet[language._characters(text)][None], table)[0] == plain_phrases(same(text), same(sample))


def test_phrases_are_longest_matches():
    sample, text = "abracadabra", "abrazcadabrabr"
    symbols = {c: k for k, c in enumerate("abrcdz", 4)}
    import numpy as np

    table = language.automaton(np.array([symbols[c] for c in sample], np.uint8), 10)
    piece = np.array([[symbols[c] for c in text] + [language._PAD] * 4], np.uint8)
    # abra | z (unknown) | cadabra | br
    assert language.phrases(piece, table).tolist() == [4]


def test_quality_on_held_out_documents(spark, sf01, odd):
    labels = jobs.table(spark, sf01, "labels")
    found = jobs.quality_scores(spark, sf01).join(labels, "doc_id").where("held_out").toPandas()
    assert (found.predicted == found.quality).mean() >= 0.93
    low = found[found.quality == 0]
    assert (low.predicted == 0).mean() >= 0.75
    rows = quality.score(odd, quality.train(jobs.table(spark, sf01, "documents"), labels)).collect()
    assert len(rows) == odd.count() and all(0 <= row.score <= 1 for row in rows)
    assert quality.train(empty(odd), labels) is None
    assert {row.score for row in quality.score(odd, None).collect()} == {0.5}


def base_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            n < 50 or 100 * len(repeated) > 50 * n)


def test_rule_figures_equal_plain_python(spark, sf01, odd):
    documents = jobs.table(spark, sf01, "documents").select("doc_id", "text", "source").unionByName(odd.select("doc_id", "text", "source"))
    found = rules.filter_by_rules(documents).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found) == \
        Counter((r.doc_id, *base_figures(r.text)) for r in documents.collect())
    assert not any(r.kept and r.base_failed for r in found)
    assert rules.filter_by_rules(empty(odd)).count() == 0


def test_lines_shared_by_many_texts_count_as_lost(spark):
    def prose(i, n=60):
        return " ".join(f"w{chr(97 + k % 26)}{chr(97 + (i * 7 + k) % 26)}{'xyz'[k % 3] * (k // 26 + 1)}" for k in range(n))

    menu = " ".join(a + b for a in "abcdefgh" for b in "ijklmnop")
    rows = [(i, f"{menu}\nown{'abcdefghij'[i]}", "a") for i in range(6)]         # mostly menu: dropped
    rows += [(10 + i, f"Page {i}\n{prose(i)}", "a") for i in range(6)]           # one short shared line: kept
    rows += [(20 + i, f"{menu}\nsame", "b") for i in range(6)]                   # exact copies are one text: kept
    rows += [(30, menu, "c")]                                                    # another source: kept
    found = {r.doc_id: r.kept for r in rules.filter_by_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), shared_by=4).collect()}
    assert {i for i, kept in found.items() if not kept} == set(range(6))


def test_shared_lines_are_removed_and_weighed_by_occurrence(spark):
    # Made up for this test: 60 of 100 words are shared, 40 of them in one line that occurs four times.
    menu, notes = " ".join(["menu"] + [a * 4 for a in "abcdefghi"]), [" ".join(a * 4 for a in part) for part in ("jklmnopqrs", "tuvwxyzäöü")]

    def own(i, n):
        return " ".join("".join("abcdefghij"[int(d)] for d in f"{i}{k:03d}") for k in range(n))

    texts = {i: f"{menu}\n{menu}\n\n{own(i, 40)}\n{notes[0]}\n{menu}\n{notes[1]}\n{menu}" for i in range(6)}
    texts |= {i: f"{menu} 12\n\n {own(i, 60)}\n" + "\n" * 300 for i in range(6, 9)}
    found = rules.filter_by_rules(spark.createDataFrame([(i, t, "a") for i, t in texts.items()], "doc_id long, text string, source string"), shared_by=4).collect()
    assert {r.doc_id: (r.base_failed, r.kept, round(r.shared_share, 6), r.text) for r in found} == {
        i: (False, False, 0.6, f"\n{own(i, 40)}") if i < 6 else (False, True, round(10 / 70, 6), f"\n {own(i, 60)}\n" + "\n" * 300) for i in texts}


def plain_verdict(url):
    rest = (url or "").split("://", 1)[1] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    best = None
    for verdict, rule in jobs.URL_RULES:
        owner, start = rule[:rule.index("/")], rule[rule.index("/"):]
        if (host == owner or host.endswith("." + owner)) and path.startswith(start) and (best is None or len(rule) > len(best[0])):
            best = rule, verdict
    return host, path, *(best or (None, "allow"))


def test_url_verdicts_equal_plain_python(spark, sf01):
    # Made up for this test.
    odd = [None, "", "no scheme/net/", "http://net", "http://net/", "http://a.NET/x", "https://xnet/", "ftp://example.net/en/1?q=/",
           "http://www.example.com/de/", "http://example.com/de", "http://Ä.org/fr/#x", "http://a.net?x/", "://net/://x", "http://example.net.\n/en/"]
    pages = jobs.table(spark, sf01, "pages").select("page_id", "url").union(
        spark.createDataFrame([(None if u == "" else 2**60 + i, u) for i, u in enumerate(odd)], "page_id long, url string"))
    found = Counter(map(tuple, urls.judge_urls(pages.selectExpr("*", "'x' as host", "1 as rule"), jobs.URL_RULES).collect()))
    assert found == Counter((r.page_id, *plain_verdict(r.url)) for r in pages.collect())
    assert urls.judge_urls(pages, []).where("verdict <> 'allow' or rule is not null").count() == 0
    assert urls.judge_urls(pages.where("false"), jobs.URL_RULES).count() == 0


def test_equal_digests_are_told_apart_by_their_text(monkeypatch):
    import numpy as np

    monkeypatch.setattr(urls, "_digest", lambda keys: np.full(len(keys), 7, np.uint64))
    arrays = urls.RuleArrays.build([("block", "a/"), ("allow", "b/"), ("block", "c/x")])
    assert arrays.judge(["b", "x.c", "d"], ["/", "/x1", "/"], "allow") == (["b/", "c/x", None], ["allow", "block", "allow"])


def test_licences(spark, sf01, odd):
    bsd = [s for s, i in licences.SENTENCES.items() if i.startswith("bsd_")]
    # Made up for this test.
    texts = {
        0: "Text.\nLicensed under the Apache License, Version 2.0.\nMore.", 1: "| table\nReleased under the MIT License.",
        2: ". ".join(bsd) + ".", 3: ". ".join(bsd[:3]) + ".", 4: "We talk about a licence here. Rights reserved for all.", 5: None, 6: "",
        7: "This work is licensed under the GNU\n  General Public License, version 3. All rights\nreserved.",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "'x' as row", "1 as sentence")
    found = {r.doc_id: r.licences for r in licences.find_licences(frame).collect()}
    assert found == {0: ["Apache-2.0"], 1: ["MIT"], 2: ["BSD-3-Clause"], 3: ["BSD-2-Clause"], 7: ["All-Rights-Reserved", "GPL-3.0"]}
    assert licences.find_licences(odd).count() == 1 and licences.find_licences(empty(odd)).count() == 0
    assert all(any(hint in sentence for hint in licences.HINTS) for sentence in licences.SENTENCES)
    known = "|".join(("Apache License, Version 2.0.", "MIT License.", "License, version 3.", "CC BY-NC 4.0.", "All rights reserved.")).replace(".", r"\.")
    documents = jobs.table(spark, sf01, "documents")
    assert {r.doc_id for r in jobs.licence_statements(spark, sf01).collect()} == {
        r.doc_id for r in documents.where(documents.text.rlike(known)).collect()}


def test_standard_notices_of_common_licences(spark):
    gnu = "This program is free software{0} you can redistribute it and/or modify\n * it under the terms of the GNU {1} as published by\n * the Free Software Foundation{2} either version {3} of the License, or\n * (at your option) any later version.\n *\n * This"
    mit = next(s for s, i in licences.SENTENCES.items() if i == "mit_grant").replace(" subject", ",\nsubject")
    notice = next(s for s, i in licences.SENTENCES.items() if i == "mit_notice")
    texts = {
        "GPL-3.0": [gnu.format(":", "General Public License", ",", 3), "Licensed under GPLv3.", "SPDX-License-Identifier: GPL-3.0-or-later"],
        "GPL-2.0": [gnu.format(";", "General Public License", ";", 2)],
        "LGPL-2.1": [gnu.format(";", "Lesser General Public License", ";", 2.1)],
        "AGPL-3.0": [gnu.format(":", "Affero General Public License", ",", 3)],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy"],
        "ISC": ["Copyright (c) 2024 Jane Doe\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
                "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.\n\nTHE SOFTWARE"],
        "Apache-2.0": ["Released under the Apache License, Version 2.0.", "This library is distributed under the terms of the Apache 2.0 licence."],
        "MIT": [f"Copyright (c) 2024 Jane Doe\n\n{mit}:\n\n{notice}.\n", "Released under MIT."],
        None: ["It is not licensed under the MIT License.", "The program is available in version 3 of the licence."],
    }
    rows = [(i, name, text) for i, (name, text) in enumerate((name, text) for name, some in texts.items() for text in some)]
    found = {r.doc_id: r.licences for r in licences.find_licences(spark.createDataFrame([(i, text) for i, _, text in rows], "doc_id long, text string")).collect()}
    assert found == {i: [name] for i, name, _ in rows if name}


def test_several_licences_in_one_statement(spark):
    texts = {
        "# SPDX-License-Identifier: MIT OR Apache-2.0\nimport os": ["Apache-2.0", "MIT"],
        "// SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)": ["BSD-3-Clause", "GPL-2.0"],
        "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option": ["Apache-2.0", "MIT"],
        "The code is dual licensed under the MIT License and the\nApache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "This article is available under CC BY-SA 4.0 and was written by Ann": ["CC-BY-SA-4.0"],
        "It is not licensed under the MIT License or the Apache License, Version 2.0.": None,
        "Licensed under the rules of chess or of draughts.": None,
        "This text is " + "also made " * 50_000 + "licensed under nothing.": None,
    }
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.find_licences(frame).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())
