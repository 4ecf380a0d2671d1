"""Validate the JSON payloads of scoring requests and parse them into typed customer records.

Each request is validated within a single row, so its records never need to be regrouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    format_string,
    get,
    inline,
    lit,
    nullif,
    posexplode_outer,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from reachcast.frames import require_columns
from reachcast.functions import json_values
from reachcast.functions.once import pushdown_barrier
from reachcast.functions.validity import all_of
from reachcast.session import ALLOW_DUPLICATE_JSON_KEYS, changed_settings
from reachcast.settings import FeatureConfig
from reachcast.sources.folders import stage

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict_batch"


def stage_validated(
    requests: DataFrame,
    scratch: str,
    endpoints: Sequence[str] = (SINGLE_ENDPOINT, BATCH_ENDPOINT),
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Run :func:`validate_requests` with the session config it needs, and stage the result."""
    with changed_settings(requests.sparkSession, ALLOW_DUPLICATE_JSON_KEYS):
        return stage(validate_requests(requests, endpoints, features), scratch)


def validate_requests(
    requests: DataFrame,
    endpoints: Sequence[str] = (SINGLE_ENDPOINT, BATCH_ENDPOINT),
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Deduplicate and validate requests to the given endpoints, returning one row per request.

    ``faults`` lists ``(record_no, field_name, reason)``. A request without errors is ``accepted``
    and has its typed ``records`` in payload order; one invalid record rejects the whole request.

    For duplicate JSON keys, the last value is used. Spark supports this only through a session
    config, which must be enabled; ``build_session`` does so.
    """
    require_columns(requests, ["request_id", "endpoint", "payload"])
    filtered = requests.where(col("endpoint").isin(*endpoints))
    deduped = filtered.select("request_id", "endpoint", "payload").dropDuplicates(
        ["request_id"]
    )

    fast_path_records = col("plain")
    items = col("items")
    records = col("records")
    typed_records = transform(items, lambda item: _cast_record(item, features))
    record_errors = transform(
        records,
        lambda record, index: _record_errors(record, items[index], index + 1, features),
    )
    errors = (
        when(fast_path_records.isNotNull(), array())
        .when(~col("is_json"), array(_error_struct(0, "", "bad_json")))
        .when(size(items) > 0, flatten(record_errors))
        .otherwise(array(_error_struct(0, "", "bad_shape")))
    )
    validated = (
        _parse_payloads(_with_fast_path_records(deduped, features), features)
        .withColumn("records", coalesce(fast_path_records, typed_records))
        .withColumn("faults", pushdown_barrier(errors))
    )
    is_accepted = size("faults") == 0
    return validated.select(
        *deduped.columns,
        is_accepted.alias("accepted"),
        when(is_accepted, records).alias("records"),
        "faults",
    )


def accepted_records(validated: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per record, with a 1-based ``record_no``."""
    exploded = validated.select(
        "request_id", posexplode_outer("records").alias("index", "record")
    )
    records = exploded.where(col("index").isNotNull())
    return records.select(
        "request_id", (col("index") + 1).alias("record_no"), "record.*"
    )


def request_faults(validated: DataFrame) -> DataFrame:
    """Return one row per validation error. ``record_no`` 0 marks a request-level error."""
    return validated.select("request_id", inline("faults"))


def rejection_reason() -> Column:
    """Format a request's first validation error, for example ``missing age in record 3``."""
    error = get("faults", 0)
    location = when(error.record_no > 0, format_string("in record %d", error.record_no))
    message = concat_ws(" ", error.reason, nullif(error.field_name, lit("")), location)
    return when(~col("accepted"), message)


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests to quarantine, with their payload, rejection reason and all errors."""
    return validated.where(~col("accepted")).select(
        "request_id",
        "endpoint",
        "payload",
        rejection_reason().alias("reason"),
        "faults",
    )


def _with_fast_path_records(requests: DataFrame, features: FeatureConfig) -> DataFrame:
    """Add ``plain``: the records of a batch that is valid as is and can skip variant parsing."""
    batch_payload = when(col("endpoint") == BATCH_ENDPOINT, col("payload"))
    parsed = json_values.parse_simple_objects(
        batch_payload, features.numeric, features.categorical
    )
    is_valid = forall("plain", lambda record: _is_valid_record(record, features))
    return requests.withColumn("plain", parsed).withColumn(
        "plain", when(is_valid, col("plain"))
    )


def _parse_payloads(requests: DataFrame, features: FeatureConfig) -> DataFrame:
    """Add ``is_json``, and ``items``: each record's features as variants, or null for a non-object.

    Spark ignores anything after the first JSON value, so the payload is wrapped in an array with
    its own hash appended as a sentinel (``seal``). With trailing text, or text that closes the
    array early, the sentinel is no longer the second element. No payload contains its own hash, so
    the sentinel is also used to tag numbers. Requests with fast-path (``plain``) records are skipped.
    """
    requests = requests.withColumn("seal", xxhash64("payload").cast("string"))
    sentinel = col("seal")
    tagged = json_values.with_tagged_numbers(col("payload"), sentinel)
    wrapped = concat(lit("["), tagged, lit(","), sentinel, lit("]"))
    item_schema = (
        f"struct<{', '.join(f'`{name}`: variant' for name in features.names)}>"
    )
    batch = try_variant_get("pair", "$[0]", f"array<{item_schema}>")
    single = array_compact(array(try_variant_get("pair", "$[0]", item_schema)))
    pair = when(col("plain").isNull(), try_parse_json(wrapped))
    return requests.withColumn("pair", pair).withColumns(
        {
            "is_json": try_variant_get("pair", "$[1]", "string").eqNullSafe(sentinel),
            "items": when(col("endpoint") == BATCH_ENDPOINT, batch).otherwise(single),
        }
    )


def _cast_record(item: Column, features: FeatureConfig) -> Column:
    """Cast a record's features to a typed struct; missing or mistyped values become null."""
    sentinel = col("seal")
    numbers = [
        json_values.extract_integer(item[n], sentinel).alias(n)
        for n in features.numeric
    ]
    strings = [
        json_values.extract_string(item[n], sentinel).alias(n)
        for n in features.categorical
    ]
    return struct(*numbers, *strings)


def _is_valid_record(record: Column, features: FeatureConfig) -> Column:
    return all_of(record[name].isNotNull() for name in features.names)


def _record_errors(
    record: Column, item: Column, record_no: Column, features: FeatureConfig
) -> Column:
    """Return the errors for a typed record's null fields. Valid records skip per-field checks."""

    def build_field_error(name: str) -> Column:
        is_missing = json_values.json_type_of(item[name]) == "VOID"
        reason = when(is_missing, "missing").otherwise("bad_type")
        return when(record[name].isNull(), _error_struct(record_no, name, reason))

    field_errors = array_compact(array(*map(build_field_error, features.names)))
    return (
        when(_is_valid_record(record, features), array())
        .when(item.isNotNull(), field_errors)
        .otherwise(array(_error_struct(record_no, "", "bad_shape")))
    )


def _error_struct(
    record_no: Column | int, field_name: str, reason: Column | str
) -> Column:
    return struct(
        lit(record_no).alias("record_no"),
        lit(field_name).alias("field_name"),
        lit(reason).alias("reason"),
    )
