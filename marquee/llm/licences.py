"""Recognise licence statements from known sentences in a known order.

Every sentence of a text is normalised (lower case, letters and digits only)
and looked up among known licence sentences. What remains of a document is a
short sequence of sentence identifiers, and ordered rules name the licence that
such a sequence stands for: the three-clause BSD licence, for instance, holds
all sentences of the two-clause one and is therefore tried first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Normalised names of the licences, by the identifier of a sentence that names them.
NAMES = {
    "apache2": ("Apache-2.0", ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"]),
    "mit": ("MIT", ["mit license", "mit"]),
    "bsd3_tag": ("BSD-3-Clause", ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license", "bsd 3 clause"]),
    "bsd2_tag": ("BSD-2-Clause", ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause"]),
    "isc": ("ISC", ["isc license", "isc"]),
    "zlib": ("Zlib", ["zlib license", "zlib"]),
    "boost": ("BSL-1.0", ["boost software license version 1 0", "boost software license 1 0", "bsl 1 0"]),
    "unlicense": ("Unlicense", ["unlicense"]),
    "mpl2": ("MPL-2.0", ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"]),
    "mpl1": ("MPL-1.1", ["mozilla public license version 1 1", "mozilla public license 1 1", "mpl 1 1"]),
    "epl2": ("EPL-2.0", ["eclipse public license version 2 0", "eclipse public license 2 0", "epl 2 0"]),
    "epl1": ("EPL-1.0", ["eclipse public license version 1 0", "eclipse public license 1 0", "epl 1 0"]),
    "cc0": ("CC0-1.0", ["cc0 1 0 universal", "creative commons zero version 1 0 universal", "cc0 1 0", "cc0"]),
}
# GNU licences: identifier, name, short name, long name and versions.
GNU = [("gpl", "GPL", "general public license", ["1", "2", "3"]), ("lgpl", "LGPL", "lesser general public license", ["2.1", "3"]),
       ("lgpl", "LGPL", "library general public license", ["2"]), ("agpl", "AGPL", "affero general public license", ["3"])]
for _id, _name, _long, _versions in GNU:
    for _version in _versions:
        _v = _version.replace(".", " ")
        _numbers = [_v] if " " in _v else [_v, f"{_v} 0"]
        NAMES[_id + _v.replace(" ", "_")] = (f"{_name}-{_version if '.' in _version else _version + '.0'}", [
            form for n in _numbers for form in (
                f"gnu {_long} version {n}", f"gnu {_long} {n}", f"gnu {_id} version {n}", f"{_id} version {n}", f"{_id}v{n}", f"gnu {_id}v{n}", f"{_id} {n}")])
for _short, _long in (("by", "attribution"), ("by sa", "attribution sharealike"), ("by nd", "attribution noderivatives"), ("by nc", "attribution noncommercial"),
                      ("by nc sa", "attribution noncommercial sharealike"), ("by nc nd", "attribution noncommercial noderivatives")):
    for _version in ("4.0", "3.0", "2.5", "2.0", "1.0"):
        _v = _version.replace(".", " ")
        _id = "cc_" + _short.replace(" ", "_") + ("" if _version == "4.0" else "_" + _v.replace(" ", "_"))
        NAMES[_id] = (f"CC-{_short.upper().replace(' ', '-')}-{_version}", [f"cc {_short} {_v}"] + [
            f"creative commons {_long} {_v}{scope}{end}" for scope in ("", " international", " unported", " generic") for end in ("", " license")])

# Normalised sentences of licence notices and their identifiers.
SENTENCES = {
    "you may not use this file except in compliance with the license": "apache2_compliance",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
    "persons to whom the software is furnished to do so subject to the following conditions": "mit_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
    "of the software": "mit_notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution": "bsd_binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission": "bsd_names",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to "
    "alter it and redistribute it freely subject to the following restrictions": "zlib",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license the software to use reproduce display distribute execute and "
    "transmit the software and to prepare derivative works of the software and to permit third parties to whom the "
    "software is furnished to do so all subject to the following": "boost",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this source code form is subject to the terms of the mozilla public license version 2 0": "mpl2",
    "the contents of this file are subject to the mozilla public license version 1 1 the license": "mpl1",
    "all rights reserved": "reserved",
}
for _and in ("and", "and or"):
    _grant = f"permission to use copy modify {_and} distribute this software for any purpose with or without fee is hereby granted"
    SENTENCES[_grant] = "bsd0"
    SENTENCES[f"{_grant} provided that the above copyright notice and this permission notice appear in all copies"] = "isc"
for _id, (_, _forms) in NAMES.items():
    for _form in _forms:
        SENTENCES[f"licensed under {_form}"] = SENTENCES[f"spdx license identifier {_form}"] = _id
        if "license" in _form:
            SENTENCES[_form] = SENTENCES[f"the {_form}"] = _id
# The GNU notices name the version in the same sentence or, after a semicolon, in the next one.
_later = []
for _id, _name, _long, _versions in GNU:
    _grant = f"you can redistribute it and or modify it under the terms of the gnu {_long}"
    _by = "as published by the free software foundation"
    SENTENCES[f"{_grant} {_by}"] = f"{_id}_grant"
    for _version in _versions:
        _v = _version.replace(".", " ")
        _own = _id + _v.replace(" ", "_")
        for _numbered in (_v, f"{_v} 0"):
            SENTENCES[f"{_grant} version {_numbered} {_by}"] = _own
            for _either in (f"version {_numbered} of the license", f"either version {_numbered} of the license"):
                SENTENCES[f"{_grant} {_by} {_either}"] = _own
                SENTENCES[_either] = "version" + _v.replace(" ", "_")
        _later.append((NAMES[_own][0], [f"{_id}_grant", "version" + _v.replace(" ", "_")]))

# Licences by the sequence of sentence identifiers that states them. Earlier rules take their sentences first.
RULES = [
    ("MIT", ["mit", "mit_grant", "mit_notice"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("Apache-2.0", ["apache2", "apache2_compliance"]),
    *_later,
    *[(name, [i]) for i, (name, _) in NAMES.items()],
    ("0BSD", ["bsd0"]),
    ("All-Rights-Reserved", ["reserved"]),
]

# Wordings that mean the same, applied in this order to a normalised sentence.
SAME = [
    (r"\blicence", "license"),
    (r" v(?:ersion)? ?(?=\d)", " version "),
    (r" (?:only|or later|or at your option any later version)$", ""),
    (r"(?<=\d) (?:only|or later|or any later version)(?= )", ""),
    (r"^(?:(?!(?:if|whether|when|unless|no|not|none|nothing) )(?:[^ ]+ ){1,8}?(?:is|are) )?(?:(?:also|hereby|made|freely|dual) ){0,5}"
     r"(?:licensed|released|distributed|available|published|provided|covered) (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:(?:the|an?) )?",
     "licensed under "),
    (r"^(licensed under .*?) (?:the license|which is available .*|see .*|as found in .*)$", "$1"),
    (r"^neither the name of .* nor the names of (?:its|their|any) contributors", "neither the name of the copyright holder nor the names of its contributors"),
]

# How a sentence or tag that lists several licences begins, and what stands between them.
LISTED = r"^(licensed under|spdx license identifier) (?:(?:either|both|any|one) (?:of )?)?(?:the )?"
BETWEEN = r" (?:or|and|with) (?:the )?(?:terms of )?(?:the )?"

# Every known sentence holds one of these, so other texts need no splitting.
HINTS = ["licen", "copyright", "reserved", "distribut", "hereby", "released", "published", "available", "provided", "covered", "version", "permission"]
_END = r"(?<=[.!?:;])(?<!\b[vV]\.)(?<!Identifier:)\s+"
# An empty line, also within a comment.
_GAP = r"\n[^\p{L}\p{N}\n]*(?=\n)"


def _normalised(sentence: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    for wording, usual in SAME:
        plain = F.regexp_replace(plain, wording, usual)
    return plain


def _statements(sentence: Column) -> Column:
    """A normalised sentence as one statement per licence it lists: 'licensed under a or b' states a and b."""
    opening = F.regexp_extract(sentence, LISTED, 1)
    names = F.split(F.regexp_replace(F.regexp_replace(sentence, LISTED, ""), " at your option$", ""), BETWEEN)
    return F.when(opening != "", F.transform(names, lambda name: F.concat(opening, F.lit(" "), name))).otherwise(F.array(sentence))


def _named(sequence: Column) -> Column:
    """Licences of an ``,id,id,`` sequence; each rule takes its sentences out of what is left."""
    state = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f",{i}," for i in ids)).alias("ids")) for name, ids in RULES])
    return F.aggregate(rules, state, lambda s, rule: F.when(
        F.contains(s["left"], rule["ids"]),
        F.struct(F.replace(s["left"], rule["ids"], F.lit(";")).alias("left"), F.array_append(s["found"], rule["name"]).alias("found"))
    ).otherwise(s), lambda s: F.array_distinct(s["found"]))


def find_licences(documents: DataFrame) -> DataFrame:
    """Documents with a licence statement: ``doc_id, licences, sentences``.

    ``licences`` are the sorted names from ``RULES``; ``sentences`` the known
    sentence identifiers found, in text order. Sentences are recognised one per
    line as well as wrapped over several lines of a paragraph. One that lists
    several licences (``MIT OR Apache-2.0``) states each of them. Documents without a known
    sentence, NULL and empty texts give no row; each repeated row gives its own.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    known = spark.createDataFrame(list(SENTENCES.items()), "sentence string, id string")
    hinted = documents.where(F.col("text").rlike(f"(?i){'|'.join(HINTS)}"))
    rows = hinted.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).select(
        "doc_id", "row", F.explode(F.array(F.split("text", rf"{_END}|\n"), F.split("text", rf"{_END}|{_GAP}"))).alias("parts"))
    found = (
        rows.select("doc_id", "row", F.monotonically_increasing_id().alias("way"), "parts")
        .select("doc_id", "row", "way", F.posexplode("parts").alias("at", "part"))
        .select("doc_id", "row", "way", "at", _normalised(F.col("part")).alias("sentence"))
        .select("doc_id", "row", "way", "at", F.posexplode(_statements(F.col("sentence"))).alias("place", "sentence"))
        .join(F.broadcast(known), "sentence")
        .groupBy("doc_id", "row", "way").agg(F.sort_array(F.collect_list(F.struct("at", "place", "id")))["id"].alias("ids"))
    )
    sequence = F.concat(F.lit(","), F.array_join("ids", ",,"), F.lit(","))
    return (
        found.select("doc_id", "row", "ids", _named(sequence).alias("names"))
        .groupBy("doc_id", "row").agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("names")))).alias("licences"),
            F.max_by("ids", F.size("ids")).alias("sentences"))
        .select("doc_id", "licences", "sentences")
    )
