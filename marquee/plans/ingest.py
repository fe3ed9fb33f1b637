"""Incremental enrichment: find titles without metadata, look them up, land and promote documents.

A pass works on whole tables:

1. ``pending_titles`` - cleaned revenue titles absent from ``film`` (SQL NOT IN).
2. ``fetch_metadata`` - the response a lookup returns for each pending title,
   taken from stored responses, or ``fetch_live`` against the service.
3. ``response_status`` / ``decode_film`` - classify and decode each response.
4. ``append_films`` - found documents are appended to the landing table ``film_temp``.
5. ``promote_films`` - landed documents move to ``film`` without duplicates.
6. ``ingest_report`` - outcome counts.

``ingest_increment`` runs the pass against a :class:`TableStore`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from marquee.operators.latest import latest_by
from marquee.operators.membership import not_in_filter
from marquee.plans.warehouse import with_clean_title
from marquee.session import ship_package
from marquee.schemas import FILM_COLUMNS, FILM_SCHEMA

OK, NOT_FOUND, MALFORMED, FETCH_ERROR = "ok", "not_found", "malformed", "fetch_error"
NO_RESPONSE = "no response"


# --------------------------------------------------------------------------
# Pending titles and stored responses
# --------------------------------------------------------------------------

def pending_titles(revenues: DataFrame, film: DataFrame) -> DataFrame:
    """Distinct cleaned revenue titles NOT IN film.Title (SQL null-aware semantics)."""
    raw = revenues.select("title").distinct()
    cleaned = with_clean_title(raw).select(F.col("_clean_title").alias("title")).distinct()
    return not_in_filter(cleaned, "title", film.select("Title"), "Title")


def latest_responses(lookups: DataFrame) -> DataFrame:
    """Per requested title, the stored response with the greatest (fetched_at, request_id)."""
    return latest_by(lookups, ["requested_title"], ["fetched_at", "request_id"],
                     ["body", "error", "fetched_at", "request_id"])


def fetch_metadata(pending: DataFrame, lookups: DataFrame) -> DataFrame:
    """One response per pending title: its latest stored response, or error 'no response'."""
    latest = latest_responses(lookups).withColumnRenamed("requested_title", "_rt")
    joined = pending.join(latest, pending["title"] == F.col("_rt"), "left")
    answered = F.col("_rt").isNotNull()
    return joined.select(
        F.col("title").alias("requested_title"),
        F.when(answered, F.col("body")).alias("body"),
        F.when(answered, F.col("error")).otherwise(F.lit(NO_RESPONSE)).alias("error"),
    )


# --------------------------------------------------------------------------
# Classifying and decoding responses
# --------------------------------------------------------------------------

def _document(body: Column) -> Column:
    """The body parsed as a JSON value (NULL when it is not exactly one complete value).

    The parser stops after the first value. Text behind it shows when the body
    is set inside an array and before another key: one of the two then breaks.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    ended = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"d":'), body, F.lit(',"end":1}'))), "$.end", "int") == 1
    return F.when(alone & ended, F.try_parse_json(body))


def _is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def response_status(body: Column, error: Column, doc: Column | None = None) -> Column:
    """'fetch_error', 'not_found', 'ok' or 'malformed', first rule that applies.

    Response is compared as text, so a JSON boolean false is not "False".
    A found document needs Response "True" and a non-empty string Title.
    """
    doc = _document(body) if doc is None else doc
    obj = _is_object(doc)
    response = F.try_variant_get(doc, "$.Response", "string")
    title_is_text = F.schema_of_variant(F.try_variant_get(doc, "$.Title", "variant")) == "STRING"
    title = F.try_variant_get(doc, "$.Title", "string")
    return (
        F.when(error.isNotNull(), F.lit(FETCH_ERROR))
        .when(body.isNull(), F.lit(NOT_FOUND))
        .when(obj & (response == "False"), F.lit(NOT_FOUND))
        .when(obj & (response == "True") & F.coalesce(title_is_text, F.lit(False)) & (F.length(title) > 0), F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )


def decode_film(doc: Column) -> list[Column]:
    """The 26 film columns read from a parsed document, by exact key name."""
    out = []
    for field in FILM_SCHEMA.fields:
        out.append(F.try_variant_get(doc, f"$.{field.name}", field.dataType.simpleString()).alias(field.name))
    return out


def classify_responses(lookups: DataFrame) -> DataFrame:
    """The lookup rows with ``status`` and, for found documents, ``film_title`` and ``imdb_id``."""
    parsed = lookups.withColumn("_doc", _document(F.col("body")))
    with_status = parsed.withColumn("status", response_status(F.col("body"), F.col("error"), F.col("_doc")))
    found = F.col("status") == OK
    return with_status.select(
        *lookups.columns,
        "status",
        F.when(found, F.try_variant_get("_doc", "$.Title", "string")).alias("film_title"),
        F.when(found, F.try_variant_get("_doc", "$.imdbID", "string")).alias("imdb_id"),
    )


def parse_responses(lookups: DataFrame) -> DataFrame:
    """Every stored response classified; Title and imdbID of found documents."""
    return classify_responses(lookups).select("request_id", "requested_title", "status", "film_title", "imdb_id")


def read_films_json(lookups: DataFrame) -> DataFrame:
    """Response bodies that are complete JSON objects, decoded into the film schema."""
    parsed = lookups.select("request_id", _document(F.col("body")).alias("_doc"))
    return parsed.where(_is_object(F.col("_doc"))).select("request_id", *decode_film(F.col("_doc")))


def append_films(fetched: DataFrame) -> DataFrame:
    """Documents a pass lands: responses with status 'ok', decoded, one per pending title."""
    parsed = fetched.select("body", "error", _document(F.col("body")).alias("_doc"))
    ok = parsed.where(response_status(F.col("body"), F.col("error"), F.col("_doc")) == OK)
    return ok.select(*decode_film(F.col("_doc")))


def promote_films(film_temp: DataFrame, film: DataFrame) -> DataFrame:
    """Landed documents to add to ``film``: one per new (imdbID, Title) pair, NULLs equal.

    Copies of a pair are collapsed with a partial aggregation (the greatest
    row wins, deterministically); pairs already in ``film`` are removed with a
    null-safe anti join.
    """
    others = [c for c in FILM_COLUMNS if c not in ("imdbID", "Title")]
    landed = (
        film_temp.where(F.col("Title").isNotNull())
        .groupBy("imdbID", "Title")
        .agg(F.max(F.struct(*others)).alias("_doc"))
    )
    known = film.select(F.col("imdbID").alias("_id"), F.col("Title").alias("_t")).distinct()
    new = landed.join(
        known, F.col("imdbID").eqNullSafe(F.col("_id")) & F.col("Title").eqNullSafe(F.col("_t")), "left_anti"
    )
    return new.select(*[F.col(c) if c in ("imdbID", "Title") else F.col("_doc")[c].alias(c) for c in FILM_COLUMNS])


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def ingest_report(lookups: DataFrame) -> DataFrame:
    """Stored lookup outcomes per status: requests and distinct requested titles."""
    parsed = parse_responses(lookups)
    return parsed.groupBy("status").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("requested_title").alias("titles")
    )


def lookup_attempt_summary(lookups: DataFrame) -> DataFrame:
    """Per requested title: attempts, first and last fetch, latest status, any success."""
    parsed = classify_responses(lookups)
    return parsed.groupBy("requested_title").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("status", F.struct("fetched_at", "request_id")).alias("last_status"),
        F.bool_or(F.col("status") == OK).alias("ever_ok"),
    )


def lookup_retry_queue(revenues: DataFrame, film: DataFrame, lookups: DataFrame) -> DataFrame:
    """Pending titles whose latest lookup failed or returned garbage, with attempt counts."""
    pending = pending_titles(revenues, film)
    fetched = fetch_metadata(pending, lookups)
    status = fetched.select("requested_title", response_status(F.col("body"), F.col("error")).alias("last_status"))
    attempts = lookups.groupBy(F.col("requested_title").alias("_rt")).agg(F.count(F.lit(1)).alias("attempts"))
    queue = status.where(F.col("last_status").isin(FETCH_ERROR, MALFORMED))
    joined = queue.join(attempts, queue["requested_title"] == F.col("_rt"), "left")
    return joined.select(
        F.col("requested_title").alias("title"), "last_status", F.coalesce("attempts", F.lit(0)).alias("attempts")
    )


def landing_backlog(film_temp: DataFrame, film: DataFrame) -> DataFrame:
    """Landed rows by outcome of promotion: 'no_title', 'already_in_film' or 'promotable'."""
    known = film.select(F.col("imdbID").alias("_id"), F.col("Title").alias("_t")).distinct().withColumn("_known", F.lit(True))
    landed = film_temp.select("imdbID", "Title")
    joined = landed.join(
        known, F.col("imdbID").eqNullSafe(F.col("_id")) & F.col("Title").eqNullSafe(F.col("_t")), "left"
    )
    outcome = (
        F.when(F.col("Title").isNull(), F.lit("no_title"))
        .when(F.col("_known"), F.lit("already_in_film"))
        .otherwise(F.lit("promotable"))
    )
    return joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def film_duplicate_report(film: DataFrame) -> DataFrame:
    """imdbIDs held by two or more film rows: rows, distinct whole rows, distinct titles."""
    copies = film.groupBy(*FILM_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = copies.groupBy("imdbID").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("Title").alias("titles"),
    )
    return per_id.where(F.col("rows") >= 2)


def pass_report(fetched: DataFrame) -> DataFrame:
    """Pending titles per outcome status of one enrichment pass."""
    status = response_status(F.col("body"), F.col("error"))
    return fetched.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("titles"))


# --------------------------------------------------------------------------
# Live lookups
# --------------------------------------------------------------------------

FETCH_SCHEMA = T.StructType([
    T.StructField("requested_title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def fetch_live(titles: DataFrame, fetch: Callable[[str, float], str], concurrency: int = 8,
               timeout: float = 5.0, secrets: Iterable[str] = ()) -> DataFrame:
    """Look up each title with ``fetch(title, timeout)`` on the executors.

    ``concurrency`` tasks run at once at most (one request in flight per
    task), which bounds the load on the service. A failing title records the
    exception in ``error`` and never stops the others; any text in
    ``secrets`` (API keys, tokens) is masked out of error messages. The
    result must be saved before it is read twice, or the lookups would run
    again.
    """
    hidden = [s for s in secrets if s]

    def mask(text: str) -> str:
        for s in hidden:
            text = text.replace(s, "***")
        return text

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for title in batch["title"]:
                try:
                    out.append((title, fetch(title, timeout), None))
                except Exception as exc:  # the failure is recorded per title
                    out.append((title, None, mask(f"{type(exc).__name__}: {exc}")))
            yield pd.DataFrame(out, columns=["requested_title", "body", "error"])

    ship_package(titles.sparkSession)
    return titles.select("title").repartition(concurrency).mapInPandas(run, FETCH_SCHEMA)


# --------------------------------------------------------------------------
# One pass against stored tables
# --------------------------------------------------------------------------

def land_films(store, fetched: DataFrame) -> DataFrame:
    """Append the found documents of a pass to the stored ``film_temp``; returns the rows added."""
    landed = store.write(append_films(fetched), "landed_films")
    store.append(landed, "film_temp")
    return landed


def promote_landed(store) -> DataFrame:
    """Append new landed films to the stored ``film``; returns the rows added, none when run again."""
    promoted = store.write(promote_films(store.read("film_temp"), store.read("film")), "promoted_films")
    store.append(promoted, "film")
    return promoted


def ingest_increment(store, responses: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run one enrichment pass on the tables of ``store`` and return its report.

    ``responses`` maps the pending titles to fetched responses; by default
    the stored ``lookup_responses`` table answers. Fetched responses are saved
    once (``fetched_responses``) and every later step reads the saved copy,
    so lookups are never repeated by a recomputation. Found documents are
    appended to ``film_temp``; ``film_temp`` is then promoted into ``film``.
    The report is saved as ``ingest_report``.
    """
    pending = pending_titles(store.read("revenues_per_day"), store.read("film"))
    fetch = responses or (lambda titles: fetch_metadata(titles, store.read("lookup_responses")))
    fetched = store.write(fetch(pending), "fetched_responses")
    land_films(store, fetched)
    promote_landed(store)
    return store.write(pass_report(fetched), "ingest_report")


__all__ = [
    "pending_titles", "latest_responses", "fetch_metadata", "response_status", "decode_film",
    "classify_responses", "parse_responses", "read_films_json", "append_films", "promote_films", "ingest_report",
    "lookup_attempt_summary", "lookup_retry_queue", "landing_backlog", "film_duplicate_report",
    "pass_report", "fetch_live", "land_films", "promote_landed", "ingest_increment",
]
