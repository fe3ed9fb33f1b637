"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

A data folder holds the raw tables as ``<table>.parquet`` (see
:class:`marquee.sources.RawTables`). These functions only wire inputs to the
DataFrame functions of :mod:`marquee.plans`, which hold the logic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import analytics as A
from marquee.plans import backfill as BF
from marquee.plans import deliveries as D
from marquee.plans import delivery_log as DL
from marquee.plans import earnings as E
from marquee.plans import film_matching as FM
from marquee.plans import film_records as FR
from marquee.plans import ingest as I
from marquee.plans import models as M
from marquee.plans import people as P
from marquee.plans import quality as Q
from marquee.plans import refresh as R
from marquee.plans import restatements as RS
from marquee.plans import tracker_files as TF
from marquee.plans import views as V
from marquee.plans import warehouse as W
from marquee.schemas import RAW_SCHEMAS
from marquee.session import work_folder
from marquee.sources import revenue_csv as RC
from marquee.sources.batches import BatchTables
from marquee.sources.parts import PartedTable
from marquee.sources.raw import RawTables
from marquee.sources.store import TableStore
from marquee.streaming import daily_late as SD
from marquee.streaming import lookup_retries as LR
from marquee.streaming import lookup_status as SL
from marquee.streaming import revenue_ingest as SR
from marquee.streaming import title_totals as ST


def raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def warehouse(spark: SparkSession, data_dir: str) -> W.Warehouse:
    """The warehouse over a data folder; a table's plan is built when it is first used."""
    raw = raw_tables(spark, data_dir)
    return W.build_warehouse(raw.film, raw.revenues)


# --- warehouse tables -------------------------------------------------------

def dim_film(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_film


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_genre


def film_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).film_genre


def dim_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_person


def dim_director(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_director


def dim_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_actor


def dim_writer(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_writer


def dim_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_distributor


def fact_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fact_daily_revenue


def fact_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fact_rating


# --- analytic views ---------------------------------------------------------

def person_title_rating_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.person_title_rating_view(warehouse(spark, data_dir))


def film_country_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.film_country_view(warehouse(spark, data_dir))


def film_language_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.film_language_view(warehouse(spark, data_dir))


def director_film_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.director_film_revenue_view(warehouse(spark, data_dir))


def actor_film_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.actor_film_revenue_view(warehouse(spark, data_dir))


def writer_film_revenue_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.writer_film_revenue_view(warehouse(spark, data_dir))


def film_genres_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.film_genres_view(warehouse(spark, data_dir))


def revenue_for_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.revenue_for_genre(warehouse(spark, data_dir))


def film_performance_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.film_performance_overview(warehouse(spark, data_dir))


def revenue_tracker_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.revenue_tracker_view(warehouse(spark, data_dir))


# --- enrichment ---------------------------------------------------------------

def pending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return I.pending_titles(raw.revenues, raw.film)


def fetch_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return I.fetch_metadata(I.pending_titles(raw.revenues, raw.film), raw.lookups)


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.parse_responses(raw_tables(spark, data_dir).lookups)


def read_films_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.read_films_json(raw_tables(spark, data_dir).lookups)


def append_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the documents found for pending titles in a fresh work store; returns the rows added."""
    return I.land_films(raw_store(spark, data_dir, "append_films"), fetch_metadata(spark, data_dir))


def promote_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new landed films to ``film`` in a fresh work store; returns the rows added."""
    return I.promote_landed(raw_store(spark, data_dir, "promote_films"))


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ingest_report(raw_tables(spark, data_dir).lookups)


def lookup_attempt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.lookup_attempt_summary(raw_tables(spark, data_dir).lookups)


def lookup_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return I.lookup_retry_queue(raw.revenues, raw.film, raw.lookups)


def landing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return I.landing_backlog(raw.film_temp, raw.film)


def film_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.film_duplicate_report(raw_tables(spark, data_dir).film)


def raw_store(spark: SparkSession, data_dir: str, job: str, folder: str | None = None) -> TableStore:
    """A store whose tables start as the raw tables of ``data_dir``.

    It lies in ``folder``, where a later run finds what an earlier one saved,
    or in a fresh work folder.
    """
    raw = raw_tables(spark, data_dir)
    seeds = {name: raw.path(name) for name in RAW_SCHEMAS}
    return TableStore(spark, folder or work_folder(spark, job), seeds=seeds, schemas=RAW_SCHEMAS)


def ingest_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One enrichment pass in a fresh work store seeded with the raw tables."""
    return I.ingest_increment(raw_store(spark, data_dir, "ingest_increment"))


# --- delivered revenue files ------------------------------------------------------

def load_revenue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the valid rows of all deliveries to the revenue table of a fresh work store and quarantine bad lines; returns the valid rows."""
    store = raw_store(spark, data_dir, "load_revenue_csv")
    valid, _ = RC.load_deliveries(store, store.read("revenue_csv"))
    return valid.drop("received_at")


def revenue_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return RC.revenue_line_quarantine(raw_tables(spark, data_dir).revenue_csv)


def merge_revenue_deliveries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge all deliveries into the revenue table stored in ``folder``, each file once; returns the table."""
    store = raw_store(spark, data_dir, "merge_revenue_deliveries", folder)
    return D.apply_deliveries(store, store.read("revenue_csv"))


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return D.incremental_warehouse_refresh(raw.revenues, raw.revenue_csv, raw.film)


# --- data quality -----------------------------------------------------------

def dedup_revenue_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedup_revenue_rows(raw_tables(spark, data_dir).revenues)


def revenue_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.revenue_row_checks(raw_tables(spark, data_dir).revenues)


def unmatched_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return Q.unmatched_revenue_report(raw.revenues, raw.film)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return Q.revenue_reconciliation(raw.revenues, raw.film, warehouse(spark, data_dir))


def title_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return Q.title_fanout_report(raw.revenues, raw.film)


def warehouse_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.warehouse_integrity_check(warehouse(spark, data_dir))


def rating_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rating_format_profile(raw_tables(spark, data_dir).film)


def film_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.film_column_profile(raw_tables(spark, data_dir).film)


def distributor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.distributor_name_variants(raw_tables(spark, data_dir).revenues)


def box_office_vs_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.box_office_vs_daily_revenue(warehouse(spark, data_dir))


def loose_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return Q.loose_title_match(raw.revenues, raw.film)


# --- dashboards and analytics --------------------------------------------------

def country_language_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.country_language_revenue(warehouse(spark, data_dir))


def country_language_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.country_language_rollup(warehouse(spark, data_dir))


def person_revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.person_revenue_impact(warehouse(spark, data_dir))


def revenue_tracker_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracker over the whole date range (both bounds open)."""
    return A.revenue_tracker_by(warehouse(spark, data_dir))


def genre_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.genre_revenue_by_year(warehouse(spark, data_dir))


def revenue_pivot_genre_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_pivot_genre_year(warehouse(spark, data_dir))


def approx_revenue_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_revenue_quantiles_by_genre(warehouse(spark, data_dir))


def distributor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distributor_monthly_share(raw_tables(spark, data_dir).revenues)


def approx_distinct_titles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_titles_per_day(raw_tables(spark, data_dir).revenues)


def heavy_hitter_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.heavy_hitter_titles(raw_tables(spark, data_dir).revenues)


def top_titles_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_titles_per_month(warehouse(spark, data_dir))


def title_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.title_running_revenue(warehouse(spark, data_dir))


def opening_weekend_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.opening_weekend_revenue(warehouse(spark, data_dir))


def revenue_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_day_over_day(warehouse(spark, data_dir))


def revenue_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_gap_fill(warehouse(spark, data_dir))


# --- people and genres ---------------------------------------------------------

def co_credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.co_credit_components(raw_tables(spark, data_dir).film)


def person_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.person_influence_rank(raw_tables(spark, data_dir).film)


def genre_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.genre_pair_cooccurrence(raw_tables(spark, data_dir).film)


def person_collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.person_collaboration_pairs(warehouse(spark, data_dir))


# --- models -------------------------------------------------------------------------

def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_revenue_forecast(warehouse(spark, data_dir))


def rating_from_metadata_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rating_from_metadata_model(raw_tables(spark, data_dir).film)


# --- saving, publishing and scheduled runs ----------------------------------------

def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    store = raw_store(spark, data_dir, "refresh_warehouse")
    return R.warehouse_counts(R.refresh_warehouse(store.read("film"), store.read("revenues_per_day"), store))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    store = raw_store(spark, data_dir, "register_views")
    wh = R.refresh_warehouse(store.read("film"), store.read("revenues_per_day"), store)
    return R.register_views(spark, wh)


def export_revenue_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.export_revenue_tracker(warehouse(spark, data_dir), work_folder(spark, "export_revenue_tracker"))


def nightly_refresh(spark: SparkSession, data_dir: str, folder: str | None = None, run_id: str | None = None) -> DataFrame:
    """The scheduled run; with the same ``folder`` and ``run_id``, by default today's date, it resumes where an earlier one stopped."""
    return R.nightly_refresh(raw_store(spark, data_dir, "nightly_refresh", folder), run_id or dt.date.today().isoformat())


# --- streaming --------------------------------------------------------------------
# Each stream keeps its progress in ``folder``: started again there, it goes on with what is new.

def stream_source(spark: SparkSession, data_dir: str, table: str) -> str:
    """A path the file-stream source accepts for a raw table stored as a file or a folder."""
    return raw_tables(spark, data_dir).path(table) + "*"


def streaming_lookup_status(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    store = raw_store(spark, data_dir, "streaming_lookup_status", folder)
    return SL.streaming_lookup_status(spark, stream_source(spark, data_dir, "lookup_responses"), store,
                                      store.root + "/_checkpoint")


def streaming_title_totals(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    store = raw_store(spark, data_dir, "streaming_title_totals", folder)
    return ST.streaming_title_totals(spark, stream_source(spark, data_dir, "revenue_csv"), store,
                                     store.root + "/_lines")


def streaming_daily_revenue_late(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    out = folder or work_folder(spark, "streaming_daily_revenue_late")
    return SD.streaming_daily_revenue_late(spark, stream_source(spark, data_dir, "revenue_csv"), out,
                                           out + "/_checkpoint")


def streaming_revenue_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    store = raw_store(spark, data_dir, "streaming_revenue_ingest", folder)
    return SR.streaming_revenue_ingest(spark, stream_source(spark, data_dir, "revenue_csv"), store,
                                       store.root + "/_checkpoint")


def streaming_lookup_retries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    out = folder or work_folder(spark, "streaming_lookup_retries")
    return LR.streaming_lookup_retries(spark, stream_source(spark, data_dir, "lookup_responses"), out + "/retries",
                                       out + "/_checkpoint")


# --- added reports ------------------------------------------------------------------

def weekday_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.weekday_revenue_share(warehouse(spark, data_dir))


def distributor_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.distributor_portfolio(raw_tables(spark, data_dir).revenues)


def rating_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rating_source_agreement(raw_tables(spark, data_dir).film)


# --- one film per figure, aliases and restatements ------------------------------------

def single_film_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return FM.single_film_daily_revenue(raw.revenues, raw.film)


def title_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return FM.title_alias_resolution(raw.revenues, raw.film, raw_store(spark, data_dir, "title_alias_resolution"))


def revenue_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return RS.revenue_version_history(raw.revenues, raw.revenue_csv)


def tracker_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return RS.tracker_change_report(raw.revenues, raw.revenue_csv, raw.film)


def person_earnings_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return E.person_earnings_effect(raw.revenues, raw.film)


def backfill_promoted_films(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Add promoted films to the warehouse saved in ``folder``, which is set up from the raw tables on the first run."""
    raw = raw_tables(spark, data_dir)
    tables = BatchTables(spark, folder or work_folder(spark, "backfill_promoted_films"), last="film")
    if not tables.batches():
        BF.save_warehouse(tables, raw.film, raw.revenues)
    return BF.backfill_promoted_films(tables, raw.film_temp, raw.revenues)


def delivery_load_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all deliveries to the revenue stored in parts in ``folder``, set up on the first run; returns what each file replaced."""
    raw = raw_tables(spark, data_dir)
    folder = folder or work_folder(spark, "delivery_load_log")
    table = PartedTable(spark, f"{folder}/revenues_per_day", "id")
    if not table.exists():
        DL.create_revenue_parts(table, raw.revenues)
    return DL.delivery_load_log(table, BatchTables(spark, f"{folder}/log", last="replacements"), raw.revenue_csv)


# --- films as single records ------------------------------------------------------------

def film_master_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One record per film, saved as the ``film`` table of a store in ``folder``, from which the warehouse can be built."""
    store = raw_store(spark, data_dir, "film_master_records", folder)
    store.write(FR.film_master_records(raw_tables(spark, data_dir).film), "film")
    return spark.read.parquet(store.path("film"))


def namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return FR.namesake_groups(raw_tables(spark, data_dir).film)


def film_release_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_tables(spark, data_dir)
    return FR.film_release_runs(raw.revenues, raw.film)


def tracker_lookup_store(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Store the daily tracker in files by title and date; returns what each file holds."""
    path = f"{folder or work_folder(spark, 'tracker_lookup_store')}/tracker"
    return TF.stored_file_report(TF.store_tracker(warehouse(spark, data_dir), path))
