"""Parse object-created notifications and route them to refine runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions.dates import EPOCH
from quotelake.functions.text import day_file_pattern, extract_day_from_key, url_decode
from quotelake.operators.indicators import DEFAULT_LOOKBACK_DAYS
from quotelake.runtime.tasks import ensure_parallelism
from quotelake.schemas import DEFAULT_DATABASE, DEFAULT_TABLE

# Possible values of a record's ``outcome``.
STARTED = "started"
SKIPPED = "skipped"
FAILED = "failed"

# The event source and object key pattern that trigger a refine run.
EVENT_SOURCE = "aws:s3"
TARGET_KEY = day_file_pattern()

BURST_GAP_MINUTES = 5

# Spark coerces any JSON value to a string, including numbers and objects. To tell real strings
# apart, every string in a payload, field names included, is prefixed with "_" before parsing.
_STRING_REST = r'((?:[^"\\]++|\\.)*+"?)'

# Records are first read as strings so that a malformed record does not affect the others.
NOTIFICATION_SCHEMA = "array<struct<_Records: string, seal: boolean>>"
RECORD_SCHEMA = """struct<
    _eventSource: string,
    _s3: struct<_bucket: struct<_name: string>, _object: struct<_key: string>>
>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _parse_payload(payload_col: str) -> Column:
    """Parse a JSON payload with a ``seal`` sentinel appended.

    A payload cannot spoof the sentinel because all of its field names are prefixed.
    """
    prefixed_json = F.regexp_replace(payload_col, f'"{_STRING_REST}', '"_$1')
    wrapped_json = F.concat(F.lit("["), prefixed_json, F.lit(', {"seal": true}]'))
    return F.from_json(wrapped_json, NOTIFICATION_SCHEMA, _STRICT_JSON_OPTIONS)


def _extract_string(field: str) -> Column:
    return F.expr(f"if(startswith({field}, '_'), substring({field}, 2), NULL)")


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a generator so downstream filters do not re-evaluate them."""
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def _explode_records(notifications: DataFrame) -> DataFrame:
    """Explode ``Records`` into one row per element. A malformed payload gets one with index -1."""
    is_malformed = """NOT coalesce(
        size(parsed) = 2 AND get(parsed, 1).seal AND get(parsed, 0) IS NOT NULL
        AND coalesce(get(parsed, 0)._Records, '[') LIKE '[%', false
    )"""
    records_expr = "from_json(get(parsed, 0)._Records, 'array<string>')"
    elements_expr = f"if(unreadable, array(NULL), {records_expr})"
    return (
        _with_columns_evaluated_once(notifications, parsed=_parse_payload("payload"))
        .withColumn("unreadable", F.expr(is_malformed))
        .withColumn("payload", F.expr("if(unreadable, payload, NULL)"))
        .selectExpr("*", f"posexplode({elements_expr}) AS (position, record)")
        .withColumn("record_index", F.expr("if(unreadable, -1, position)"))
    )


def classify_records(
    notifications: DataFrame, key_pattern: str = TARGET_KEY
) -> DataFrame:
    """Return one row per record with its ``outcome``. Stateless, so it also supports streaming.

    A payload that is not exactly one notification produces one failed row with ``record_index`` -1.
    For duplicate JSON fields, the last value is used. Failed rows include their ``error`` and the
    offending text in ``record``. Started rows get the ``dt`` parsed from their object key.
    Notifications are not deduplicated.
    """
    events_df = _with_columns_evaluated_once(
        _explode_records(notifications), event=F.from_json("record", RECORD_SCHEMA)
    )
    extracted_df = _with_columns_evaluated_once(
        events_df,
        from_store=F.expr(f"event._eventSource <=> '_{EVENT_SOURCE}'"),
        bucket=_extract_string("event._s3._bucket._name"),
        object_key=url_decode(_extract_string("event._s3._object._key")),
    )
    has_s3_location = "from_store AND bucket IS NOT NULL AND object_key IS NOT NULL"
    error_expr = f"""
        CASE
            WHEN unreadable THEN 'the payload is not a notification'
            WHEN record IS NULL OR record NOT LIKE '{{%' THEN 'the record is not an object'
            WHEN from_store AND NOT ({has_s3_location}) THEN 'the record lacks a bucket name or a key'
        END
    """
    validated_df = _with_columns_evaluated_once(
        extracted_df,
        dt=extract_day_from_key("object_key", key_pattern),
        error=F.expr(error_expr),
    )
    unprefixed_record = F.regexp_replace("record", f'"_{_STRING_REST}', '"$1')
    return validated_df.withColumn("record", unprefixed_record).selectExpr(
        "notice_id",
        "received_at",
        "record_index",
        f"""CASE
            WHEN error IS NOT NULL THEN '{FAILED}'
            WHEN from_store AND dt IS NOT NULL THEN '{STARTED}'
            ELSE '{SKIPPED}'
        END AS outcome""",
        """CASE
            WHEN error IS NOT NULL THEN NULL
            WHEN NOT from_store THEN 'not_s3'
            WHEN dt IS NULL THEN 'key_not_target'
        END AS reason""",
        *(
            f"if({has_s3_location}, {name}, NULL) AS {name}"
            for name in ("bucket", "object_key", "dt")
        ),
        "error",
        "if(error IS NULL, NULL, coalesce(payload, record)) AS record",
    )


def route_arrivals(
    notifications: DataFrame,
    root: str | None = None,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    database: str = DEFAULT_DATABASE,
    table: str = DEFAULT_TABLE,
    key_pattern: str = TARGET_KEY,
) -> DataFrame:
    """Classify and deduplicate records, then add refine job arguments to the started ones.

    The lake root defaults to each record's own bucket unless ``root`` is given.
    """
    bucket_uri = F.concat(F.lit("s3://"), "bucket")
    root = (root or "").strip().rstrip("/")
    job_args = {
        "root_uri": root or bucket_uri,
        "input_uri": F.concat_ws("/", bucket_uri, "object_key"),
        "lookback_days": lookback_days,
        "catalog_database": database,
        "catalog_table": table,
    }
    is_started = F.col("outcome") == STARTED
    records = classify_records(
        ensure_parallelism(notifications), key_pattern
    ).distinct()
    return records.withColumns(
        {name: F.when(is_started, value) for name, value in job_args.items()}
    )


def accepted_records(
    notifications: DataFrame, key_pattern: str = TARGET_KEY
) -> DataFrame:
    """Return the records that reference a daily raw file, ignoring duplicate notifications."""
    started_df = classify_records(
        ensure_parallelism(notifications), key_pattern
    ).filter(F.col("outcome") == STARTED)
    columns = ["notice_id", "record_index", "received_at", "bucket", "object_key", "dt"]
    return started_df.select(*columns).distinct()


def build_arrival_notices(objects: DataFrame) -> DataFrame:
    """Build an object-created notification per object, for stores that do not emit them."""
    s3_fields = "struct(bucket AS name) AS bucket, struct(url_encode(object_key) AS key) AS object"
    record_expr = f"struct('{EVENT_SOURCE}' AS eventSource, struct({s3_fields}) AS s3)"
    return objects.selectExpr(
        "xxhash64(bucket, object_key, modified_at) AS notice_id",
        "modified_at AS received_at",
        f"to_json(struct(array({record_expr}) AS Records)) AS payload",
    )


def _time_bucket_start(minutes: int) -> Column:
    """Floor ``received_at`` to a multiple of ``minutes``, regardless of the session time zone."""
    epoch_micros = f"timestampdiff(MICROSECOND, {EPOCH}, received_at)"
    offset_micros = f"pmod({epoch_micros}, {minutes * 60_000_000})"
    return F.expr(f"timestampadd(MICROSECOND, -{offset_micros}, received_at)")


def hourly_triggers(records: DataFrame) -> DataFrame:
    """Count accepted records, distinct files and repeat triggers per bucket and hour."""
    return (
        records.groupBy("bucket", _time_bucket_start(60).alias("hour_start"))
        .agg(
            F.count("*").alias("triggers"),
            F.count_distinct("object_key").alias("files"),
        )
        .withColumn("repeats", F.expr("triggers - files"))
    )


def trigger_bursts(
    records: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Sessionize each file's accepted records into bursts with gaps of at most ``gap_minutes``.

    Records in the same ``gap_minutes`` time bucket always share a burst. Pre-aggregating by time
    bucket bounds the window's input by elapsed time, however many notifications a file receives.
    """
    file_keys = ["bucket", "object_key", "dt"]
    time_buckets = records.groupBy(
        *file_keys, _time_bucket_start(gap_minutes).alias("cell")
    ).agg(
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.count("*").alias("records"),
    )
    file_window = Window.partitionBy(*file_keys).orderBy("cell")
    gap_cutoff = F.lag("last_at").over(file_window) + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        time_buckets.withColumn("opens", F.col("first_at") > gap_cutoff)
        .withColumn("burst", F.count_if("opens").over(file_window))
        .groupBy(*file_keys, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("records").alias("records"),
        )
        .drop("burst")
    )
