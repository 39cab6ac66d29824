"""Replay and audit topics from the earliest offset without affecting their consumers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from delayflow.functions.documents import column_names
from delayflow.operators import messages
from delayflow.operators.decoding import decode
from delayflow.schemas import REQUEST_FIELDS
from delayflow.workspace import Workspace

log = logging.getLogger(__name__)


def replay_requests(workspace: Workspace) -> DataFrame:
    """Decode every request message into typed columns, which are null if the payload is not a JSON object."""
    decoded = decode(workspace.table("request_messages"), "payload", REQUEST_FIELDS)
    return decoded.select("msg_offset", "is_object", *column_names(REQUEST_FIELDS))


def audit_responses(
    workspace: Workspace, target_uuid: str = messages.MONITOR_UUID
) -> DataFrame:
    """Log the response message count, and return each message's kind and whether it contains ``target_uuid``."""
    count = workspace.source("response_messages").read().count()
    if count:
        log.info("The response topic holds %d messages", count)
    else:
        log.warning("The response topic is empty")
    return messages.audit_messages(workspace.table("response_messages"), target_uuid)
