"""Delivered revenue CSV files: reading, parsing, validation and quarantine.

Delivered files hold a header ``id,date,title,revenue,theaters,distributor``
and one figure per line. Lines are handled as a table of
(file_name, line_number, line, received_at) so that a bad line is routed to
quarantine with a reason instead of failing the load. Parsing is done with
Spark's own string functions:

* fields split at commas outside double quotes; a quoted field may hold
  commas and ``""`` stands for one quote; field text is not trimmed and an
  empty field is NULL;
* a line is valid when its double quotes balance, it has six fields, the
  date is empty or a real ``YYYY-MM-DD`` date and the revenue is empty or an
  optional minus sign and digits within BIGINT range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marquee.schemas import REVENUE_COLUMNS

# Stands for a comma outside quotes while a line is split; a line holds no line feed of its own.
SEPARATOR = "\n"
FIELDS = ["id", "date", "title", "revenue", "theaters", "distributor"]
REASONS = ["bad_quote", "field_count", "bad_date", "bad_revenue"]


def read_delivery_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files under ``path`` as a table of numbered lines.

    Each file is read whole (files are one delivery each), split into lines
    and numbered from 1; ``received_at`` is the file's modification time.
    """
    files = (
        spark.read.format("text").option("wholetext", "true").load(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.regexp_replace("value", "\r?\n\\z", "").alias("value"),
        )
    )
    lines = files.select("file_name", "received_at", F.posexplode(F.split("value", "\r?\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_number"), "line", "received_at")


def _once(df: DataFrame, keep: list[str], *cols: Column) -> DataFrame:
    """Add ``cols`` computed exactly once per row.

    They are produced by a one-element ``inline`` generator. The optimizer
    does not inline a generator's output into later filters and projections,
    so an expensive expression (the quote-aware split) is not re-evaluated
    for every column and condition that uses it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*cols))))


def parse_revenue_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not line 1, not empty) with typed fields and the first failing reason.

    ``reason`` is NULL for a valid line.
    """
    base = ["file_name", "line_number", "line", "received_at"]
    data = lines.where((F.col("line_number") != 1) & (F.col("line") != ""))
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    split = _once(data, base, (quotes % 2 == 1).alias("_odd"), _fields(F.col("line")).alias("_fields"))
    raw = split.select(*base, "_odd", F.size("_fields").alias("_n"),
                       *[F.try_element_at("_fields", F.lit(i + 1)).alias(f"_raw_{name}") for i, name in enumerate(FIELDS)])
    texts = _once(raw, base + ["_odd", "_n"], *[_unquote_named(f"_raw_{name}").alias(name) for name in FIELDS])
    date_ok = F.col("date").isNull() | (
        F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date("date", "yyyy-MM-dd").isNotNull()
    )
    revenue_ok = F.col("revenue").isNull() | (
        F.col("revenue").rlike("^-?[0-9]+$") & F.col("revenue").try_cast("bigint").isNotNull()
    )
    reason = (
        F.when(F.col("_odd"), F.lit("bad_quote"))
        .when(F.col("_n") != 6, F.lit("field_count"))
        .when(~date_ok, F.lit("bad_date"))
        .when(~revenue_ok, F.lit("bad_revenue"))
    )
    judged = _once(texts, base + FIELDS, reason.alias("reason"))
    valid = F.col("reason").isNull()
    return judged.select(
        *base,
        F.when(valid, F.col("id")).alias("id"),
        F.when(valid, F.try_to_date("date", "yyyy-MM-dd")).alias("date"),
        F.when(valid, F.col("title")).alias("title"),
        F.when(valid, F.col("revenue").try_cast("bigint")).alias("revenue"),
        F.when(valid, F.col("theaters")).alias("theaters"),
        F.when(valid, F.col("distributor")).alias("distributor"),
        "reason",
    )


def _fields(line: Column) -> Column:
    """Fields of a line: of its pieces between double quotes, every other one lies outside quotes."""
    pieces = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(SEPARATOR))).otherwise(piece))
    return F.split(F.array_join(pieces, '"'), SEPARATOR, -1)


def _unquote_named(name: str) -> Column:
    field = F.col(name)
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.expr(f"substring(`{name}`, 2, length(`{name}`) - 2)"), F.lit('""'), F.lit('"'))
    text = F.when(quoted, inner).otherwise(field)
    return F.when(text != "", text)


def load_revenue_csv(lines: DataFrame) -> DataFrame:
    """Valid delivered lines as typed revenue rows, with their file and line number."""
    parsed = parse_revenue_lines(lines).where(F.col("reason").isNull())
    return parsed.select("file_name", "line_number", *REVENUE_COLUMNS)


def delivered_rows(lines: DataFrame) -> DataFrame:
    """Valid delivered rows with the delivery order columns (received_at, file_name, line_number)."""
    parsed = parse_revenue_lines(lines).where(F.col("reason").isNull())
    return parsed.select("received_at", "file_name", "line_number", *REVENUE_COLUMNS)


def revenue_line_quarantine(lines: DataFrame) -> DataFrame:
    """Every data line that cannot be loaded, with the first reason it fails."""
    parsed = parse_revenue_lines(lines).where(F.col("reason").isNotNull())
    return parsed.select("file_name", "line_number", "line", "reason")


def load_deliveries(store, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse delivered lines once, add the valid rows to the stored ``revenues_per_day`` and quarantine the others.

    Returns (valid rows, quarantine) as saved; a bad line never fails the run.
    """
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("bad")
    parsed = store.write(parse_revenue_lines(lines).withColumn("outcome", outcome), "parsed_revenue_lines", ["outcome"])
    valid = parsed.where("outcome = 'valid'").select("file_name", "line_number", "received_at", *REVENUE_COLUMNS)
    store.append(valid.select(*REVENUE_COLUMNS), "revenues_per_day")
    return valid, store.write(parsed.where("outcome = 'bad'").select("file_name", "line_number", "line", "reason"), "revenue_quarantine")


def read_revenues_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Delivered CSV files under ``path`` as (typed revenue rows, quarantined lines).

    Headers are skipped and a bad line never fails the read; it is returned
    in the second DataFrame with its reason.
    """
    lines = read_delivery_files(spark, path)
    return load_revenue_csv(lines), revenue_line_quarantine(lines)
