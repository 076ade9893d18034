"""Plain-Python versions of the dump rules, for checking the Spark jobs on small data."""

from __future__ import annotations

import re
import urllib.parse
from datetime import datetime

import pandas as pd

BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")
DIGITS = re.compile(r"[0-9]+")


def decode_title(title: str) -> str:
    if BAD_ESCAPE.search(title):
        return title
    try:
        return urllib.parse.unquote_to_bytes(title).decode("utf-8")
    except UnicodeDecodeError:
        return title


def parse(line: str):
    if line is None:
        return None
    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split(" ")
    if len(parts) != 4 or not parts[0] or not parts[1]:
        return None
    if not (DIGITS.fullmatch(parts[2]) and DIGITS.fullmatch(parts[3])):
        return None
    return parts[0], parts[1], int(parts[2]), int(parts[3])


def file_hour(name: str) -> datetime:
    m = re.search(r"pagecounts-(\d{8}-\d{6})", name)
    return datetime.strptime(m.group(1), "%Y%m%d-%H%M%S")


def hourly_counts(data_dir: str) -> pd.DataFrame:
    lines = pd.read_parquet(f"{data_dir}/pagecount_lines.parquet")
    lines = lines.drop_duplicates(["file_name", "line_no"])
    acc: dict = {}
    for name, line in zip(lines["file_name"], lines["line"]):
        p = parse(line)
        if p is None:
            continue
        key = (file_hour(name), p[0], decode_title(p[1]))
        v, b = acc.get(key, (0, 0))
        acc[key] = (v + p[2], b + p[3])
    rows = [(h, pr, pg, v, b) for (h, pr, pg), (v, b) in acc.items()]
    return pd.DataFrame(rows, columns=["hour", "project", "page", "views", "bytes"])
