"""Flag upload payloads that cannot be stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetring.functions.payload import MAX_PAYLOAD_BYTES, is_one_json_value

EMPTY_PAYLOAD = "empty_payload"
TOO_LARGE = "too_large"
INVALID_JSON = "invalid_json"


def validate_payloads(uploads: DataFrame, max_bytes: int | None = MAX_PAYLOAD_BYTES) -> DataFrame:
    """Add ``reject_reason``: the first of empty, oversized or malformed JSON.

    Rejected rows stay in the output with their reason, so one bad line never
    fails a batch.  ``max_bytes=None`` disables the size check.
    """
    payload = F.col("payload")
    reason = F.when(payload.isNull() | (payload == ""), F.lit(EMPTY_PAYLOAD))
    if max_bytes is not None:
        reason = reason.when(F.octet_length(payload) > max_bytes, F.lit(TOO_LARGE))
    reason = reason.when(~is_one_json_value(payload), F.lit(INVALID_JSON))
    return uploads.withColumn("reject_reason", reason.otherwise(F.lit(None).cast("string")))
