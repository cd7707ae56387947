"""Landed responses of the daily GBP to THB rate feed.

Each landed row holds one HTTP response. A response is used all or nothing:
one malformed element discards the whole response, as the daily job that
fetched it would have failed on it. Validation runs as native expressions
over Spark's VARIANT type (``try_parse_json``), so no Python touches a row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmith.schemas import RATES

# Checks in the order they are applied; the first failing one is the reason.
REJECT_REASONS = (
    "http_status",
    "not_json",
    "not_array",
    "empty",
    "missing_id",
    "missing_date",
    "bad_date",
    "no_rate_field",
)

# ISO day, optionally followed by T or a space and a time of day, optionally
# with a zone offset (Z, +hh, +hhmm or +hh:mm).
ISO_DATE_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def _field(element: Column, name: str) -> Column:
    """The field as a VARIANT: SQL NULL when absent, a VARIANT null when JSON null."""
    return F.try_variant_get(element, f"$.{name}", "variant")


def _date_text(element: Column) -> Column:
    return F.try_variant_get(element, "$.date", "string")


def _is_valid_iso_day(text: Column) -> Column:
    return text.rlike(ISO_DATE_TEXT) & F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per FetchId: landed rows sharing a FetchId are copies."""
    return payloads.dropDuplicates(["FetchId"])


def checked_payloads(payloads: DataFrame, distinct: bool = True) -> DataFrame:
    """Distinct payloads with the parsed element array, ``records`` and ``reason``.

    ``reason`` is null for a usable payload, else the first failing check of
    :data:`REJECT_REASONS`.
    """
    source = distinct_payloads(payloads) if distinct else payloads
    parsed = source.withColumn("_json", F.try_parse_json("Body"))
    parsed = parsed.withColumn("_elements", F.try_variant_get("_json", "$", "array<variant>"))
    elements = F.col("_elements")

    missing_id = F.exists(elements, lambda e: _field(e, "id").isNull())
    missing_date = F.exists(elements, lambda e: _field(e, "date").isNull())
    bad_date = F.exists(
        elements,
        lambda e: ~F.is_variant_null(_field(e, "date"))
        & ~F.coalesce(_is_valid_iso_day(_date_text(e)), F.lit(False)),
    )
    has_rate_field = F.exists(elements, lambda e: _field(e, "gbp_thb").isNotNull())

    reason = (
        F.when(F.col("HttpStatus").isNull() | (F.col("HttpStatus") != 200), F.lit("http_status"))
        .when(F.col("_json").isNull(), F.lit("not_json"))
        .when(elements.isNull(), F.lit("not_array"))
        .when(F.size(elements) == 0, F.lit("empty"))
        .when(missing_id, F.lit("missing_id"))
        .when(missing_date, F.lit("missing_date"))
        .when(bad_date, F.lit("bad_date"))
        .when(~has_rate_field, F.lit("no_rate_field"))
    )
    return parsed.withColumn("records", F.size(elements)).withColumn("reason", reason)


def rate_payload_audit(payloads: DataFrame) -> DataFrame:
    """One row per distinct fetch: whether it is usable and why not."""
    return checked_payloads(payloads).select(
        F.col("FetchId").alias("fetch_id"),
        F.col("FetchedAt").alias("fetched_at"),
        F.col("HttpStatus").alias("http_status"),
        F.col("reason").isNull().alias("usable"),
        F.col("reason"),
        F.col("records").cast("int").alias("records"),
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """The landed rows of every unusable fetch, with the reason, for quarantine."""
    return checked_payloads(payloads).where(F.col("reason").isNotNull()).select(
        "FetchId", "FetchedAt", "HttpStatus", "Body", "reason"
    )


def _records_of(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    usable = checked.where(F.col("reason").isNull())
    exploded = usable.select("FetchId", *keep, F.posexplode("_elements").alias("position", "element"))
    date_text = _date_text(F.col("element"))
    return exploded.select(
        *keep,
        F.col("FetchId").alias("fetch_id"),
        F.col("position").cast("int").alias("position"),
        F.to_date(F.substring(date_text, 1, 10), "yyyy-MM-dd").alias("rate_date"),
        F.try_variant_get("element", "$.gbp_thb", "double").alias("gbp_thb"),
    )


def ingest_rates(payloads: DataFrame) -> DataFrame:
    """Daily rate records of every usable payload.

    Columns ``fetch_id, position, rate_date, gbp_thb``; ``position`` is the
    0-based index of the record in its response. Unusable payloads add
    nothing; with none usable the result is empty but typed.
    """
    return _records_of(checked_payloads(payloads))


def records_with_fetch_time(payloads: DataFrame) -> DataFrame:
    """Rate records of usable payloads with their ``FetchedAt``; landed copies kept.

    For streams: copies of a landed row give identical records, which the
    latest-record aggregation absorbs.
    """
    return _records_of(checked_payloads(payloads, distinct=False), keep=("FetchedAt",))


def best_rate_per_day(payloads: DataFrame) -> DataFrame:
    """``rate_date`` and ``best``, the day's rate record from the latest fetch that has one (``best.gbp_thb``)."""
    records = records_with_fetch_time(payloads).where(F.col("rate_date").isNotNull() & F.col("gbp_thb").isNotNull())
    return records.groupBy("rate_date").agg(F.max(F.struct("FetchedAt", "fetch_id", "position", "gbp_thb")).alias("best"))


def latest_fetch_rates(payloads: DataFrame, as_of: _dt.datetime | None = None) -> DataFrame:
    """Rates as one daily run sees them: the latest fetch if usable, else none.

    The latest fetch is the one with the largest FetchedAt, then FetchId,
    among fetches made at or before ``as_of``. An unusable latest fetch gives
    an empty, typed table; earlier usable fetches are never used instead.
    """
    if as_of is not None:
        # Through text, so the wall-clock value never passes through a session time zone.
        cutoff = F.lit(as_of.isoformat(sep=" ") if isinstance(as_of, _dt.datetime) else str(as_of)).cast("timestamp_ntz")
        payloads = payloads.where(F.col("FetchedAt") <= cutoff)
    latest = payloads.agg(F.max(F.struct("FetchedAt", "FetchId")).alias("_latest")).select(
        F.col("_latest.FetchId").alias("FetchId")
    )
    chosen = payloads.join(F.broadcast(latest), "FetchId", "left_semi")
    return ingest_rates(chosen)


def landed_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rate-feed responses saved one per file, shaped like the landed payload table.

    Each file is one successful response body; its modification time is the
    fetch time and a hash of its path the fetch id. The files are read by
    Spark's binary file source, so no body passes through the driver.
    """
    files = spark.read.format("binaryFile").load(folder)
    return files.select(
        F.xxhash64("path").alias("FetchId"),
        F.col("modificationTime").cast("timestamp_ntz").alias("FetchedAt"),
        F.lit(200).alias("HttpStatus"),
        F.decode("content", "UTF-8").alias("Body"),
    )


def empty_rates(spark: SparkSession) -> DataFrame:
    """A typed rate table with no rows."""
    return spark.createDataFrame([], RATES)


# Reference SQL (DuckDB dialect) over a ``rate_payloads`` view: the same
# checks written independently with JSON functions, used by the tests.
RATE_CHECK_CTES = r"""
rp_distinct AS (
  SELECT FetchId, any_value(FetchedAt) AS FetchedAt, any_value(HttpStatus) AS HttpStatus,
         any_value(Body) AS Body
  FROM rate_payloads GROUP BY FetchId
), rp_parsed AS (
  SELECT *, CASE WHEN Body IS NOT NULL AND json_valid(Body) THEN Body::JSON END AS j
  FROM rp_distinct
), rp_elements AS (
  SELECT FetchId, unnest(generate_series(0, CAST(json_array_length(j) AS BIGINT) - 1)) AS position,
         unnest(json_extract(j, '$[*]')) AS e
  FROM rp_parsed WHERE json_type(j) = 'ARRAY' AND json_array_length(j) > 0
), rp_element_checks AS (
  SELECT FetchId, position, e,
         json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'id') AS has_id,
         json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'date') AS has_date,
         json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'gbp_thb') AS has_rate,
         CASE WHEN json_type(e) = 'OBJECT' AND list_contains(json_keys(e), 'date')
                   AND json_type(e, '$.date') <> 'NULL' THEN
           coalesce(regexp_full_match(json_extract_string(e, '$.date'),
             '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?')
             AND try_strptime(substr(json_extract_string(e, '$.date'), 1, 10), '%Y-%m-%d') IS NOT NULL, false)
         ELSE true END AS date_ok
  FROM rp_elements
), rp_summary AS (
  SELECT FetchId, bool_and(has_id) AS all_id, bool_and(has_date) AS all_date,
         bool_and(date_ok) AS all_date_ok, bool_or(has_rate) AS any_rate
  FROM rp_element_checks GROUP BY FetchId
), rp_checked AS (
  SELECT p.FetchId, p.FetchedAt, p.HttpStatus, p.j,
         CASE WHEN json_type(p.j) = 'ARRAY' THEN CAST(json_array_length(p.j) AS INTEGER) END AS records,
         CASE WHEN p.HttpStatus IS NULL OR p.HttpStatus <> 200 THEN 'http_status'
              WHEN p.j IS NULL THEN 'not_json'
              WHEN json_type(p.j) <> 'ARRAY' THEN 'not_array'
              WHEN json_array_length(p.j) = 0 THEN 'empty'
              WHEN NOT s.all_id THEN 'missing_id'
              WHEN NOT s.all_date THEN 'missing_date'
              WHEN NOT s.all_date_ok THEN 'bad_date'
              WHEN NOT s.any_rate THEN 'no_rate_field'
         END AS reason
  FROM rp_parsed p LEFT JOIN rp_summary s USING (FetchId)
), rate_records AS (
  SELECT c.FetchId AS fetch_id, CAST(c.position AS INTEGER) AS position,
         TRY_CAST(substr(json_extract_string(c.e, '$.date'), 1, 10) AS DATE) AS rate_date,
         TRY_CAST(json_extract_string(c.e, '$.gbp_thb') AS DOUBLE) AS gbp_thb
  FROM rp_element_checks c JOIN rp_checked k ON c.FetchId = k.FetchId
  WHERE k.reason IS NULL
)"""

RATE_RECORDS_SQL = f"WITH {RATE_CHECK_CTES}\nSELECT * FROM rate_records"

RATE_PAYLOAD_AUDIT_SQL = f"""WITH {RATE_CHECK_CTES}
SELECT FetchId AS fetch_id, FetchedAt AS fetched_at, HttpStatus AS http_status,
       reason IS NULL AS usable, reason, records
FROM rp_checked"""

LATEST_FETCH_RATES_SQL = f"""WITH {RATE_CHECK_CTES}
SELECT r.* FROM rate_records r
WHERE r.fetch_id = (SELECT FetchId FROM rate_payloads ORDER BY FetchedAt DESC, FetchId DESC LIMIT 1)"""
