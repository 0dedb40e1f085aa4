"""Batch and streaming queries over object-created notifications."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators import inventory
from quotelake.plans import routing
from quotelake.queries.files import DAY_FILE_KEY
from quotelake.queries.refine import REFINED_TABLE
from quotelake.schemas import INDICATORS
from quotelake.sources.lake import scratch_lake
from quotelake.sources.refined_table import read_refined_files
from quotelake.sources.tables import read_table, stream_table
from quotelake.streaming import arrivals

MAIN_BUCKET = "example-lake-main"

_RECORDS = f"""
    parsed AS (
        SELECT DISTINCT notice_id, received_at, try_cast(payload AS JSON) AS body
        FROM arrival_notices
    ),
    judged AS (
        SELECT *, coalesce(
            json_type(body) = 'OBJECT'
            AND coalesce(json_type(body, '$.Records'), 'NULL') IN ('NULL', 'ARRAY'), false
        ) AS sound
        FROM parsed
    ),
    listed AS (
        SELECT *, if(sound, json_extract(body, '$.Records[*]'), [NULL]) AS items FROM judged
    ),
    elements AS (
        SELECT notice_id, received_at, sound, unnest(items) AS item,
               generate_subscripts(items, 1) AS place
        FROM listed
    ),
    located AS (
        SELECT *, coalesce(json_type(item) = 'OBJECT', false) AS is_object,
               coalesce((item ->> '$.eventSource') = 'aws:s3', false) AS from_store,
               coalesce(from_store AND json_type(item, '$.s3.bucket.name') = 'VARCHAR'
                        AND json_type(item, '$.s3.object.key') = 'VARCHAR', false) AS complete,
               if(complete, item ->> '$.s3.bucket.name', NULL) AS bucket,
               if(complete, url_decode(regexp_replace(
                   replace(replace(item ->> '$.s3.object.key', '+', ' '), '%', '%25'),
                   '%25([0-9A-Fa-f]{{2}})', '%\\1', 'g'
               )), NULL) AS object_key
        FROM elements
    ),
    records AS (
        SELECT notice_id, received_at, if(sound, place - 1, -1)::INT AS record_index,
               CASE WHEN NOT is_object OR (from_store AND NOT complete) THEN 'failed'
                    WHEN regexp_full_match(object_key, '{DAY_FILE_KEY}') THEN 'started'
                    ELSE 'skipped' END AS outcome,
               if(outcome = 'skipped', if(from_store, 'key_not_target', 'not_s3'), NULL) AS reason,
               bucket, object_key
        FROM located
    ),
    accepted AS (SELECT * FROM records WHERE outcome = 'started')
"""


def _notice_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "arrival_notices")


def route_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each notification record as started, skipped or failed, with refine arguments."""
    notifications = read_table(spark, tables_dir, "arrival_notices")
    return routing.plan_refine_runs(notifications, scratch_lake(spark))


ROUTE_ARRIVALS_SQL = f"""
    WITH {_RECORDS},
    runs AS (
        SELECT notice_id, record_index, 's3://' || bucket AS root_uri,
               's3://' || bucket || '/' || object_key AS input_uri, 7 AS lookback_days,
               'default' AS catalog_database, 'b3_refined' AS catalog_table
        FROM accepted
    )
    SELECT * EXCLUDE (received_at) FROM records LEFT JOIN runs USING (notice_id, record_index)
"""


def reconcile_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile daily files with notifications, marking each unannounced, stale, missing or OK."""
    return inventory.reconcile_arrivals(
        read_table(spark, tables_dir, "lake_objects"),
        read_table(spark, tables_dir, "arrival_notices"),
    )


RECONCILE_ARRIVALS_SQL = f"""
    WITH {_RECORDS},
    files AS (SELECT * FROM lake_objects WHERE regexp_full_match(object_key, '{DAY_FILE_KEY}'))
    SELECT bucket, object_key, count(notice_id) AS records, max(received_at) AS last_received_at,
           modified_at,
           CASE WHEN modified_at IS NULL THEN 'no_file' WHEN count(notice_id) = 0 THEN 'unannounced'
                WHEN max(received_at) < modified_at THEN 'stale' ELSE 'ok' END AS status
    FROM files FULL JOIN accepted USING (bucket, object_key)
    GROUP BY bucket, object_key, modified_at
"""


def refine_on_arrival(
    spark: SparkSession, tables_dir: str, bucket: str = MAIN_BUCKET
) -> DataFrame:
    """Refine each day referenced in the notification stream and return the written indicators."""
    lake = scratch_lake(spark)
    raw = read_table(spark, tables_dir, "raw_quotes")
    stream = _notice_stream(spark, tables_dir)
    arrivals.refine_on_arrival(stream, lake, bucket, raw=raw).awaitTermination()
    quotes = read_refined_files(spark, lake).filter("dataset = 'quotes'")
    return quotes.select("dt", "ticker", "trade_date", "closing_price", *INDICATORS)


REFINE_ON_ARRIVAL_SQL = f"""
    WITH {_RECORDS}, {REFINED_TABLE}
    SELECT dt, ticker, trade_date, closing_price, prev_close, daily_return_pct, ma7_close
    FROM quote_rows WHERE dt IN (
        SELECT regexp_extract(object_key, '{DAY_FILE_KEY}', 1) FROM accepted
        WHERE bucket = '{MAIN_BUCKET}'
    )
"""


def stream_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count refine triggers and repeated files in the notification stream per bucket and hour."""
    lake = scratch_lake(spark)
    arrivals.count_arrivals(_notice_stream(spark, tables_dir), lake).awaitTermination()
    return arrivals.arrival_counts_table(spark, lake).read().drop("dt")


STREAM_ARRIVAL_COUNTS_SQL = f"""
    WITH {_RECORDS}
    SELECT bucket, date_trunc('hour', received_at) AS hour_start, count(*) AS triggers,
           count(DISTINCT object_key) AS files, triggers - files AS repeats
    FROM accepted GROUP BY bucket, hour_start
"""


def stream_trigger_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize the notification stream by file into bursts that each need one refine run."""
    lake = scratch_lake(spark)
    arrivals.group_bursts(_notice_stream(spark, tables_dir), lake).awaitTermination()
    return arrivals.trigger_bursts_table(spark, lake).read().drop("dt")


STREAM_TRIGGER_BURSTS_SQL = f"""
    WITH {_RECORDS},
    pauses AS (
        SELECT *, received_at - lag(received_at) OVER (
                   PARTITION BY bucket, object_key ORDER BY received_at
               ) AS pause
        FROM accepted
    ),
    bursts AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE) OVER (
                   PARTITION BY bucket, object_key ORDER BY received_at
               ) AS burst
        FROM pauses
    )
    SELECT bucket, object_key, min(received_at) AS first_at, max(received_at) AS last_at,
           count(*) AS records
    FROM bursts GROUP BY bucket, object_key, burst
"""
