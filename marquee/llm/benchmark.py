"""Find documents that hold benchmark questions, also with other names and numbers.

A text is split into words and numbers once. Each of them has a value, its
lower-case form, and a template, in which numbers, capitalised words and units
after a number are typed placeholders. Every run of ``WINDOW`` words of a
question is indexed by its values and by its templates, a shorter question as
one run, and a document looks up the runs at each of its words. A run of
placeholders alone says nothing and is found by its values only. A hit fixes
how question and document line up. The whole question is then compared with
the document at that place, and the values in the placeholders must map one to
one, as they do when a question is merely re-parameterised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marquee.llm.columns import let, upto
from marquee.operators.scratch import Scratch

WINDOW = 6
# So many words in a row are a passage of an item; fewer can be a common phrase.
PASSAGE = 13
# Runs of fixed width, about 80 bytes each in a hash table: an index of up to this many is sent to every executor.
SENT_RUNS = 2**21
NUMBER, NAME, UNIT = "#", "@", "%"
# Units of measurement and money that may follow a number.
UNITS = (
    "mm cm m km mg g kg ml l s min h inch inches foot feet yard yards mile miles ounce ounces pound pounds gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years meter meters metre metres "
    "kilometer kilometers kilometre kilometres gram grams kilogram kilograms liter liters litre litres percent degrees "
    "dollar dollars cent cents euro euros"
).split()
# Possessive, so that a list of any length is read in a loop; otherwise each of its numbers takes a stack frame.
_WORD = r"\p{N}++(?:[.,]\p{N}++)*+|\p{L}++"
# A word with what sets it apart as the first of a sentence, if anything does.
_OPENING = rf"((?:^|[^\p{{L}}\p{{N}},;\s])\s*)?({_WORD})"


def parsed(text: Column) -> Column:
    """The words of a text as two arrays of equal length, ``templates`` and ``values``."""
    def both(line: Column) -> Column:
        marked = F.regexp_replace(F.regexp_replace(line, r"(?<!\p{L})\p{Lu}+\p{Ll}\p{L}*", NAME), r"\p{N}[^ ]*", NUMBER)
        united = F.regexp_replace(F.lower(marked), rf"(?<={NUMBER} )(?:{'|'.join(UNITS)})(?![^ ])", UNIT)
        return F.struct(*[F.array_remove(F.split(x, " "), "").alias(name) for x, name in ((united, "templates"), (F.lower(line), "values"))])

    return let(F.array_join(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0)), " "), both)


def _opens(text: Column) -> Column:
    """For every word of :func:`parsed`, whether it may be capitalised only because a sentence starts there."""
    whole, word = (F.regexp_extract_all(text, F.lit(_OPENING), F.lit(group)) for group in (0, 2))
    return F.zip_with(whole, word, lambda x, y: x != y)


def _runs(words: Column, size: Column | int) -> Column:
    """Place and hash of every run of ``size`` words."""
    return F.transform(upto(F.size(words) - size + 1), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice(words, i + 1, size)).alias("run")))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_words: int = 10) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, matched, item_words, changed_slots``.

    One row per document and item, for the place where most words agree:
    ``matched`` of the item's ``item_words`` words, at least ``min_words`` or
    the whole item if that is shorter. They must be half of the item or hold
    ``PASSAGE`` words in a row, since unrelated texts share common phrases. ``changed_slots`` counts placeholders
    with another value than in the item; if there are any, at least half of the
    matched words must be words rather than placeholders. Items without a word
    or number, NULL texts and rows with a NULL id match nothing; repeated rows
    count once. Other columns are ignored.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "benchmark")
    items = (
        benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
        .select("item_id", F.xxhash64("text").alias("item"), parsed(F.col("text")).alias("own"), _opens(F.col("text")).alias("opens")))
    items = scratch.save(items.withColumn("item_words", F.size("own.values")).where("item_words > 0"), "items")
    size = F.least("item_words", F.lit(WINDOW))
    telling = F.filter(_runs(F.col("own.templates"), size), lambda x: F.exists(
        F.slice("own.templates", x["at"] + 1, size), lambda word: ~word.isin(NUMBER, NAME, UNIT)))
    index = scratch.save(items.select("item", "item_words", F.inline(F.concat(telling, _runs(F.col("own.values"), size)))).distinct(), "index")
    if index.count() <= SENT_RUNS:
        index = F.broadcast(index)
    sizes = [row[0] for row in items.select(size).distinct().collect()]

    docs = documents.where("doc_id is not null and text is not null").select("doc_id", "text", F.xxhash64("text").alias("content"))
    offered = docs.select("doc_id", "content", F.inline(let(parsed(F.col("text")), lambda doc: F.concat(
        F.array().cast("array<struct<at:int,run:bigint>>"), *[_runs(doc[kind], n) for n in sizes for kind in ("templates", "values")]))).alias("start", "run"))
    places = scratch.save(
        offered.join(index, "run").groupBy("doc_id", "content")
        .agg(F.collect_set(F.struct("item", "item_words", (F.col("start") - F.col("at")).alias("shift"))).alias("places")), "places")

    def cut(doc: Column) -> Column:
        return F.transform("places", lambda place: F.struct(place["item"].alias("item"), F.transform(
            upto(place["item_words"]), lambda i: F.struct(
                F.get(doc["templates"], i + place["shift"]).alias("template"),
                F.get(doc["values"], i + place["shift"]).alias("value"))).alias("there")))

    compared = (
        docs.join(places, ["doc_id", "content"]).select("doc_id", F.inline(let(parsed(F.col("text")), cut)))
        .join(items, "item").select("doc_id", "item_id", "item_words", _compare().alias("found"))
        .select("doc_id", "item_id", "item_words", "found.*")
    )
    enough = (F.col("matched") >= F.least(F.lit(min_words), F.col("item_words"))) & (
        (2 * F.col("matched") >= F.col("item_words")) | (F.col("in_a_row") >= PASSAGE))
    worded = (F.col("changed_slots") == 0) | (2 * F.col("slots") <= F.col("matched"))
    return (compared.where(enough & worded & F.col("consistent")).groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("matched", "item_words", "changed_slots"), F.struct("matched", -F.col("changed_slots"))).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def _compare() -> Column:
    """Agreement of an item, ``own`` and ``opens``, with the words ``there`` of a document."""
    def pair(there: Column, i: Column) -> Column:
        here, same = F.get("own.values", i), F.get("own.values", i).eqNullSafe(there["value"])
        return F.struct(
            here.alias("here"), there["value"].alias("there"), F.get("opens", i).alias("opens"),
            (same | F.get("own.templates", i).eqNullSafe(there["template"])).alias("equal"),
            # The first word of a sentence is a name only if it changes.
            (F.get("own.templates", i).isin(NUMBER, NAME, UNIT) & ~(F.get("opens", i) & same)).alias("slot"))

    def fitting(equal: Column) -> Column:
        """Without first words of sentences that were replaced in another way than a name is."""
        return F.filter(equal, lambda x: ~(x["slot"] & x["opens"]) | F.forall(
            equal, lambda y: (x["here"] == y["here"]) == (x["there"] == y["there"])))

    def summary(equal: Column) -> Column:
        return let(F.filter(equal, lambda x: x["slot"]), lambda slots: let(
            F.array_distinct(F.transform(slots, lambda x: F.struct(x["here"], x["there"]))), lambda distinct: F.struct(
                F.size(equal).alias("matched"), F.size(slots).alias("slots"),
                F.size(F.filter(slots, lambda x: x["here"] != x["there"])).alias("changed_slots"),
                ((F.size(distinct) == F.size(F.array_distinct(distinct["here"])))
                 & (F.size(distinct) == F.size(F.array_distinct(distinct["there"])))).alias("consistent"))))

    def longest(pairs: Column) -> Column:
        """Most equal words in a row."""
        none = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
        return F.aggregate(pairs, none, lambda run, x: let(F.when(x["equal"], run["now"] + 1).otherwise(0), lambda now: F.struct(
            now.alias("now"), F.greatest(run["most"], now).alias("most"))), lambda run: run["most"])

    return let(F.transform("there", pair), lambda pairs: let(
        let(F.filter(pairs, lambda x: x["equal"]), fitting), summary).withField("in_a_row", longest(pairs)))
