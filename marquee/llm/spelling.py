"""Group spelling variants: words that differ in one letter.

All words form a trie, kept as a table from each node (the letters so far) to
the letters that follow it. A search state is a word, the position reached in
it, a node and the number of edits made. Level by level, the states of a depth
are joined with the nodes of that depth and move on: along the word's own
letter, or, once per word, along another letter or past a letter of the word.
A state that ends where a word ends, after one edit, has found a neighbour.

An edit lies in one half of a word, so the other half agrees. Every word
starts its search where its first half ends, and once more, read backwards,
where its second half ends. No search starts at the root, where all words meet.

Levels are as many as the letters of the longest word. Words of more than
``LONGEST`` letters are therefore left out of the trie and found through the
half that agrees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from marquee.operators.scratch import Scratch

LETTERS = r"[A-Za-zÀ-ÿ]+"
LONGEST = 32
END = "$"


def lowered(word: Column) -> Column:
    """A word with A-Z in lower case and all other letters as they are."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def text_words(documents: DataFrame) -> DataFrame:
    """Every run of letters of the texts, A-Z lower-cased: ``doc_id, word``. NULL texts have none."""
    return documents.select("doc_id", F.explode(F.regexp_extract_all(lowered(F.col("text")), F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct words of a column ``word`` with how often they occur, without short and rare ones: ``word, n``."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _char(text: str, at: Column) -> Column:
    return F.substring(text, at, F.lit(1))


def _moves(edits: Column) -> Column:
    """Next states, as letter, position and edits, of a state at a node whose ``letters`` follow."""
    own, after = _char("path", F.col("at")), _char("path", F.col("at") + 1)

    def state(letter: Column, steps: int, edits: Column | int) -> Column:
        return F.struct(letter.alias("letter"), (F.col("at") + steps).alias("at"), F.lit(edits).cast("int").alias("edits"))

    onward = F.when(F.array_contains("letters", own) & ((own != END) | (edits == 1)), F.array(state(own, 1, edits)))
    # Each pair is met from one side: from the smaller letter, or from the longer word.
    other = F.transform(F.filter("letters", lambda letter: (letter > own) & (letter != END)), lambda letter: state(letter, 1, 1))
    # In a run of equal letters only the last one is left out, since leaving out any gives the same word.
    past = F.when((after != own) & F.array_contains("letters", after), F.array(state(after, 2, 1)))
    none = F.array().cast("array<struct<letter:string,at:int,edits:int>>")
    return F.concat(F.coalesce(onward, none), F.when((edits == 0) & (own != END), F.concat(other, F.coalesce(past, none))).otherwise(none))


def _found_in_trie(scratch: Scratch, words: DataFrame) -> DataFrame:
    """Pairs of near words, each from one side: ``word, other``."""
    forward = words.select(F.concat("word", F.lit(END)).alias("path"), F.lit(">").alias("side"), F.floor(F.length("word") / 2).alias("half"))
    backward = words.select(F.concat(F.reverse("word"), F.lit(END)).alias("path"), F.lit("<").alias("side"), F.ceil(F.length("word") / 2).alias("half"))
    paths = scratch.save(forward.unionByName(backward).withColumn("half", F.col("half").cast("int")), "paths")
    bounds = paths.agg(F.min("half"), F.max(F.length("path"))).first()
    if bounds[0] is None:
        return words.select("word", F.col("word").alias("other")).where("false")
    first, last = bounds
    trie = scratch.save(
        paths.select("side", "path", F.explode(F.sequence(F.lit(first), F.length("path") - 1)).alias("depth"))
        .groupBy("depth", "side", F.substring("path", F.lit(1), F.col("depth")).alias("node"))
        .agg(F.collect_set(_char("path", F.col("depth") + 1)).alias("letters")), "trie", by="depth")
    starts = paths.select("side", "path", (F.col("half") + 1).alias("at"), F.lit(0).alias("edits"), "half",
                          F.substring("path", F.lit(1), F.col("half")).alias("node"))
    state = ["side", "path", "at", "edits", "node"]
    found, frontier = [], None
    for depth in range(first, last):
        begun = starts.where(F.col("half") == depth).select(state)
        frontier = begun if frontier is None else frontier.unionByName(begun)
        nodes = trie.where(F.col("depth") == depth).select("side", "node", "letters")
        moved = frontier.join(nodes, ["side", "node"]).select("side", "path", "node", F.inline(_moves(F.col("edits"))))
        moved = scratch.save(moved.select("side", "path", "at", "edits", F.concat("node", "letter").alias("node")), "frontier")
        found.append(moved.where(F.endswith("node", F.lit(END))))
        frontier = moved.where(~F.endswith("node", F.lit(END)))
    ends = found[0]
    for more in found[1:]:
        ends = ends.unionByName(more)

    def word(path: str) -> Column:
        letters = F.expr(f"left({path}, length({path}) - 1)")
        return F.when(F.col("side") == ">", letters).otherwise(F.reverse(letters))

    return ends.select(word("path").alias("word"), word("node").alias("other"))


def _found_by_halves(words: DataFrame) -> DataFrame:
    """Pairs of near words of which at least one is too long for the trie, each from one side: ``word, other``.

    Words meet in the half that agrees, under the length of the longer word.
    """
    def halves(more: int) -> DataFrame:
        size = F.length("word") + more
        first, rest = F.expr(f"left(word, int((length(word) + {more}) / 2))"), F.expr(f"right(word, length(word) + {more} - int((length(word) + {more}) / 2))")
        return words.where(size > LONGEST).select("word", F.explode(F.array(
            F.struct(size.alias("size"), F.lit(">").alias("side"), F.xxhash64(first).alias("half")),
            F.struct(size.alias("size"), F.lit("<").alias("side"), F.xxhash64(rest).alias("half")))).alias("key"))

    others = halves(0).unionByName(halves(1)).withColumnRenamed("word", "other")
    same_size = F.length("word") == F.length("other")
    return (halves(0).join(others, "key").where(~same_size | (F.col("word") < F.col("other")))
            .where(F.levenshtein("word", "other", 1) == 1).select("word", "other"))


def _roots(scratch: Scratch, forms: DataFrame) -> DataFrame:
    """The last form that is reached from each word of ``word, form``: ``word, root``. Each round doubles the steps taken."""
    ends = scratch.save(forms.select("word", F.col("form").alias("root")), "roots", rolling=True)
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.save(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots", rolling=True)
        ends = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return ends
        scratch.release(keep_last=1)


def group_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Spelling variants among the words of a corpus: ``word, form, root, n, n_near, form_n``.

    ``words`` has a column ``word`` with a row for each occurrence. Words of
    fewer than ``min_letters`` code points or fewer than ``min_count``
    occurrences are left out. Two words are near if one inserted, deleted or
    replaced code point turns one into the other. ``form`` is the near word that
    occurs most (``form_n``; ties go to the first in code point order), if that
    is at least ``times`` as often as the word's own ``n``. ``root`` is where
    following forms ends, the word itself without a form. ``n_near`` counts near
    words.

    NULL and empty words are left out, and other columns are ignored. Words may
    hold any character but ``$``.
    """
    if times < 2:
        raise ValueError("times must be at least 2, so that forms lead to more and more frequent words")
    scratch = Scratch(words.sparkSession, "spelling")
    counted = scratch.save(count_words(words, min_letters, min_count), "words")
    pairs = _found_in_trie(scratch, counted.where(F.length("word") <= LONGEST)).unionByName(_found_by_halves(counted))
    near = pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"))).distinct()
    counts = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    most = near.join(counts, "other").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("form"))).alias("first"))
    formed = -F.col("first.less") >= times * F.col("n")
    judged = scratch.save(counted.join(most, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(formed, F.col("first.form")).alias("form"), F.when(formed, -F.col("first.less")).alias("form_n")), "judged")
    roots = _roots(scratch, judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
