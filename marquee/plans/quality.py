"""Data-quality reports on the raw tables and the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marquee.functions import clean_title, parse_int, rating_format, strip_ws
from marquee.functions.unicode import casefold_spaces, nfkc_casefold_spaces
from marquee.plans.warehouse import Warehouse
from marquee.schemas import FILM_TEXT_COLUMNS, REVENUE_COLUMNS

REVENUE_ISSUES = [
    "null_title", "null_revenue", "negative_revenue", "null_theaters", "bad_theaters",
    "null_distributor", "untrimmed_distributor", "repeated_row", "conflicting_id",
]


def _copies(revenues: DataFrame) -> DataFrame:
    """Distinct revenue rows (NULLs equal) with their number of copies."""
    return revenues.groupBy(*REVENUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def dedup_revenue_rows(revenues: DataFrame) -> DataFrame:
    """Distinct revenue rows with copy counts, flagging ids that still carry other figures.

    Rows are dealt out by id once; copies and figures of one id then lie together.
    """
    variants = F.count(F.lit(1)).over(Window.partitionBy("id"))
    return _copies(revenues.repartition("id")).select(*REVENUE_COLUMNS, "copies", (variants > 1).alias("conflicting"))


def revenue_row_checks(revenues: DataFrame) -> DataFrame:
    """Loaded revenue rows per data-quality issue; all nine issues listed, 0 when absent."""
    flagged = dedup_revenue_rows(revenues)
    n = F.col("copies")
    issue = {
        "null_title": F.col("title").isNull(),
        "null_revenue": F.col("revenue").isNull(),
        "negative_revenue": F.col("revenue") < 0,
        "null_theaters": F.col("theaters").isNull(),
        "bad_theaters": F.col("theaters").isNotNull() & parse_int("theaters").isNull(),
        "null_distributor": F.col("distributor").isNull(),
        "untrimmed_distributor": strip_ws("distributor") != F.col("distributor"),
    }
    sums = [F.sum(F.when(cond, n).otherwise(0)).alias(name) for name, cond in issue.items()]
    sums.append(F.sum(n - 1).alias("repeated_row"))
    sums.append(F.sum(F.when(F.col("conflicting"), n).otherwise(0)).alias("conflicting_id"))
    totals = flagged.agg(*sums)
    stacked = F.stack(F.lit(len(REVENUE_ISSUES)), *[x for name in REVENUE_ISSUES for x in (F.lit(name), F.coalesce(F.col(name), F.lit(0)).cast("long"))])
    return totals.select(stacked.alias("issue", "rows"))


def unmatched_reasons(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """Fate of revenue per spelling of a title: ``clean_title, reason, rows, revenue``.

    ``reason`` is null_distributor, unknown_title or matched. Rows are summed
    per title before films are looked up, so no title is too large for the join.
    """
    titles = film.where(F.col("Title").isNotNull()).select(F.col("Title").alias("_ft")).distinct().withColumn("_known", F.lit(True))
    spellings = revenues.groupBy("title", F.col("distributor").isNull().alias("_no_distributor")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("revenue"))
    joined = spellings.withColumn("clean_title", clean_title("title")).join(titles, F.col("clean_title") == F.col("_ft"), "left")
    reason = (
        F.when(F.col("_no_distributor"), F.lit("null_distributor"))
        .when(F.col("_known").isNull(), F.lit("unknown_title"))
        .otherwise(F.lit("matched"))
    )
    return joined.select("clean_title", reason.alias("reason"), "rows", "revenue")


def unmatched_revenue_report(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """Revenue rows by fate: reaches the fact, or dropped for a NULL distributor or unknown title."""
    return unmatched_reasons(revenues, film).groupBy("reason").agg(
        F.sum("rows").alias("rows"),
        F.sum("revenue").alias("revenue"),
        F.countDistinct("clean_title").alias("titles"),
    )


def revenue_reconciliation(revenues: DataFrame, film: DataFrame, wh: Warehouse) -> DataFrame:
    """Raw revenue against the fact total: dropped rows and revenue added by title fan-out."""
    matched = F.col("reason") == "matched"

    def total(name: str, column: str, condition: Column | None = None) -> Column:
        value = F.col(column) if condition is None else F.when(condition, F.col(column))
        return F.coalesce(F.sum(value), F.lit(0)).alias(name)

    raw = unmatched_reasons(revenues, film).agg(
        total("raw_rows", "rows"), total("raw_revenue", "revenue"), total("matched_revenue", "revenue", matched),
        total("dropped_rows", "rows", ~matched), total("dropped_revenue", "revenue", ~matched))
    fact = wh.film_revenue().agg(
        F.coalesce(F.sum("fact_rows"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("fact_revenue"),
    )
    fact_rows = fact.select("fact_rows").scalar()
    fact_revenue = fact.select("fact_revenue").scalar()
    return raw.select(
        "raw_rows", "raw_revenue", "matched_revenue", "dropped_rows", "dropped_revenue",
        fact_rows.alias("fact_rows"), fact_revenue.alias("fact_revenue"),
        (fact_revenue - F.col("matched_revenue")).alias("fanout_revenue"),
    )


def title_fanout_report(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """Titles held by several film rows and how many fact rows their revenue becomes."""
    films = film.where(F.col("Title").isNotNull()).groupBy(F.col("Title").alias("title")).agg(F.count(F.lit(1)).alias("films"))
    shared = films.where(F.col("films") >= 2)
    spellings = revenues.where(F.col("distributor").isNotNull()).groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    revenue_rows = spellings.groupBy(clean_title("title").alias("_clean_title")).agg(F.sum("n").alias("revenue_rows"))
    joined = shared.join(revenue_rows, F.col("title") == F.col("_clean_title"), "left")
    rr = F.coalesce(F.col("revenue_rows"), F.lit(0))
    return joined.select("title", "films", rr.alias("revenue_rows"), (F.col("films") * rr).alias("fact_rows"))


# Keys of bridges and facts, with the dimension that each belongs to.
KEY_REFERENCES = {
    "film_genre": {"dim_film_id": "dim_film", "dim_genre_id": "dim_genre"},
    "dim_director": {"dim_film_id": "dim_film", "dim_person_id": "dim_person"},
    "dim_actor": {"dim_film_id": "dim_film", "dim_person_id": "dim_person"},
    "dim_writer": {"dim_film_id": "dim_film", "dim_person_id": "dim_person"},
    "fact_daily_revenue": {"dim_film_id": "dim_film", "dim_distributor_id": "dim_distributor"},
    "fact_rating": {"dim_film_id": "dim_film"},
}
DIMENSIONS = ["dim_film", "dim_genre", "dim_person", "dim_distributor"]


def warehouse_integrity_check(wh: Warehouse) -> DataFrame:
    """Key checks: unique non-NULL dimension ids, and no orphan keys in bridges and facts.

    All dimension ids are stacked into one (dimension, id) table and all
    foreign keys into one (check, dimension, key) table. Each bridge and fact is
    built once for both of its keys, and keys are counted before they are looked up.
    """
    spark = wh.dim_film.sparkSession
    ids = None
    for name in DIMENSIONS:
        part = getattr(wh, name).select(F.lit(name).alias("dim"), F.col("id"))
        ids = part if ids is None else ids.unionByName(part)
    per_id = ids.groupBy("dim", "id").agg(F.count(F.lit(1)).alias("n"))
    unique = per_id.where(F.col("id").isNull() | (F.col("n") > 1)).groupBy(
        F.concat(F.lit("unique:"), F.col("dim")).alias("check_name")).agg(F.sum("n").alias("violations"))
    refs = None
    for table, keys in KEY_REFERENCES.items():
        # Pairs of keys repeat for every day and rating, so they are counted before they are taken apart.
        pairs = getattr(wh, table).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        part = pairs.select("n", F.inline(F.array(*[
            F.struct(F.lit(f"orphan:{table}.{column}").alias("check_name"), F.lit(dim).alias("dim"), F.col(column).alias("key"))
            for column, dim in keys.items()])))
        refs = part if refs is None else refs.unionByName(part)
    known = per_id.where(F.col("id").isNotNull()).select(F.col("dim").alias("_dim"), F.col("id").alias("_id"))
    orphans = refs.join(known, (F.col("dim") == F.col("_dim")) & (F.col("key") == F.col("_id")), "left_anti").groupBy(
        "check_name").agg(F.sum("n").alias("violations"))
    names = [f"unique:{d}" for d in DIMENSIONS] + [f"orphan:{t}.{c}" for t, keys in KEY_REFERENCES.items() for c in keys]
    checks = spark.createDataFrame([(n,) for n in names], "check_name string")
    found = unique.unionByName(orphans)
    return checks.join(found, "check_name", "left").select(
        "check_name", F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"))


def rating_format_profile(film: DataFrame) -> DataFrame:
    """Raw rating values per source and format, showing how many the common scale reads."""
    ratings = film.select(F.inline("Ratings"))
    return ratings.groupBy(F.col("Source").alias("source"), rating_format("Value").alias("format")).agg(
        F.count(F.lit(1)).alias("ratings")
    )


def film_column_profile(film: DataFrame) -> DataFrame:
    """Per text column of film: rows, NULLs, 'N/A' values, blanks and distinct values.

    The table is turned into (column, value) pairs and counted per distinct
    pair first, so all 25 columns share one shuffle of distinct values.
    """
    pairs = film.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FILM_TEXT_COLUMNS
    ])).alias("p")).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    v = F.col("value")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(v == "N/A", F.col("n"))), F.lit(0)).alias("na"),
        F.coalesce(F.sum(F.when(v.isNotNull() & (strip_ws(v) == ""), F.col("n"))), F.lit(0)).alias("blank"),
        F.count(v).alias("distinct_values"),
    )
    return profile


def distributor_name_variants(revenues: DataFrame) -> DataFrame:
    """Distributor spellings that differ only in case or spacing."""
    texts = revenues.where(F.col("distributor").isNotNull()).groupBy("distributor").agg(F.count(F.lit(1)).alias("rows"))
    normed = texts.withColumn("normalized", casefold_spaces("distributor"))
    variants = normed.groupBy(F.col("normalized").alias("_n")).agg(F.count(F.lit(1)).alias("variants"))
    joined = normed.join(variants, F.col("normalized") == F.col("_n"))
    return joined.where(F.col("variants") > 1).select("distributor", "normalized", "rows", "variants")


def box_office_vs_daily_revenue(wh: Warehouse) -> DataFrame:
    """Each film's stated box office against the sum of its daily revenue."""
    films = wh.dim_film.where(F.col("box_office").isNotNull()).select(F.col("id").alias("dim_film_id"), "title", "box_office")
    joined = films.join(wh.film_revenue(), "dim_film_id")
    ratio = F.when((F.col("box_office") != 0) & F.col("revenue").isNotNull(),
                   F.col("revenue").cast("double") / F.col("box_office").cast("double"))
    return joined.select("title", "box_office", F.col("revenue").alias("daily_revenue"), ratio.alias("ratio"))


def loose_title_match(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """Film titles proposed for revenue titles without an exact match, ignoring case, form and spacing.

    Both sides are keyed by the loose form and joined on it, an equi-join.
    """
    film_titles = film.where(F.col("Title").isNotNull()).select(F.col("Title").alias("film_title")).distinct()
    exact = film_titles.select(F.col("film_title").alias("_exact"))
    titles = revenues.where(F.col("title").isNotNull()).select(F.col("title").alias("revenue_title")).distinct()
    missing = titles.join(exact, clean_title("revenue_title") == F.col("_exact"), "left_anti")
    left = missing.withColumn("_k", nfkc_casefold_spaces(clean_title("revenue_title")))
    right = film_titles.withColumn("_k2", nfkc_casefold_spaces(clean_title("film_title")))
    joined = left.join(right, (F.col("_k") == F.col("_k2")) & (F.col("_k") != ""))
    return joined.select("revenue_title", "film_title")
