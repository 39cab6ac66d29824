"""Deterministic ids derived from a form's key, so they are stable across task retries and batch replays."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    pmod,
    sha1,
    substring,
    translate,
    unix_seconds,
)

from delayflow.functions.values import ColumnOrName

FORM_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:delayflow:request-form")


def name_uuid(name: Column, namespace: uuid.UUID = FORM_NAMESPACE) -> Column:
    """Return the name-based UUID (version 5) of a string."""
    hex_digest = sha1(concat(lit(namespace.bytes), name.cast("binary")))
    variant = translate(substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        substring(hex_digest, 1, 8),
        substring(hex_digest, 9, 4),
        concat(lit("5"), substring(hex_digest, 14, 3)),
        concat(variant, substring(hex_digest, 18, 3)),
        substring(hex_digest, 21, 12),
    )


def document_id(timestamp: ColumnOrName, sequence_number: ColumnOrName) -> Column:
    """Build a 24-digit hex id: 8 digits for the timestamp's epoch seconds and 16 for the sequence number."""
    return format_string(
        "%08x%016x", pmod(unix_seconds(timestamp), lit(2**32)), sequence_number
    )
