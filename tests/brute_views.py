"""Plain-Python decoding of the message log, for checking the Spark decoder on small data."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pandas as pd

ISO = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)")


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def classify(value: bytes | None):
    """(status, fields) for one raw value."""
    if value is None:
        return "null_value", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_json", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    et = obj.get("event_time")
    ok = (
        _is_int(obj.get("req_id"))
        and _is_int(obj.get("client_id"))
        and isinstance(et, str)
        and ISO.fullmatch(et) is not None
        and isinstance(obj.get("project"), str)
        and obj["project"] != ""
        and isinstance(obj.get("page"), str)
        and obj["page"] != ""
        and obj.get("action") in ("view", "search", "edit")
        and (obj.get("bytes") is None or _is_int(obj.get("bytes")))
        and (obj.get("agent") is None or isinstance(obj.get("agent"), str))
    )
    if not ok:
        return "bad_fields", None
    ts = datetime.fromisoformat(et.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    return "valid", (ts, obj["req_id"], obj["project"].lower(), obj["page"], obj["action"], obj["client_id"], obj.get("bytes"), obj.get("agent"))


def records(data_dir: str) -> pd.DataFrame:
    log = pd.read_parquet(f"{data_dir}/view_messages.parquet")
    return log.drop_duplicates(["topic", "partition", "offset"]).reset_index(drop=True)


def decoded(data_dir: str) -> pd.DataFrame:
    rows = []
    for r in records(data_dir).itertuples(index=False):
        status, fields = classify(r.value)
        if status == "valid":
            bts = pd.Timestamp(r.timestamp).tz_convert("UTC").tz_localize(None)
            rows.append((r.topic, r.partition, r.offset, bts, *fields))
    cols = ["topic", "partition", "offset", "broker_ts", "event_time", "req_id", "project", "page", "action", "client_id", "bytes", "agent"]
    return pd.DataFrame(rows, columns=cols).astype(object)


def requests(data_dir: str) -> pd.DataFrame:
    d = decoded(data_dir).sort_values(["req_id", "partition", "offset"])
    return d.drop_duplicates(["req_id"]).reset_index(drop=True)


def status_counts(data_dir: str) -> dict:
    out = {"records": 0, "valid": 0, "null_value": 0, "not_json": 0, "bad_fields": 0}
    for v in records(data_dir)["value"]:
        out["records"] += 1
        out[classify(v)[0]] += 1
    return out
