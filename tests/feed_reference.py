"""A plain-Python reading of the raw sales feed, used as a brute-force check."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import duckdb

FIELDS = ("sale_id", "sale_date", "month", "shopper_id", "product_id", "region",
          "quantity", "amount", "status")
_INT = re.compile(r"-?[0-9]+")
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_LENIENT_DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")
_LENIENT_NUMBER = re.compile(r"([+-]?[0-9]+)(\.[0-9]+)?")
_RANGES = {"quantity": (-2**31, 2**31 - 1), "amount": (-2**63, 2**63 - 1)}


def feed_lines(data_dir: str):
    path = os.path.join(data_dir, "purchase_feed.parquet")
    return duckdb.sql(f"SELECT batch_id, file_name, received_at, line_no, line "
                      f"FROM read_parquet('{path}') ORDER BY batch_id, line_no").fetchall()


def split(line: str) -> list[str | None]:
    fields = next(csv.reader([line]))
    return [f if f != "" else None for f in fields]


def _date(text: str) -> dt.date | None:
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def strict(line: str):
    fields = split(line)
    ok = len(fields) == 9
    fields = (fields + [None] * 9)[:9]
    row = dict(zip(FIELDS, fields))
    for name in ("quantity", "amount"):
        raw = row[name]
        if raw is None:
            continue
        low, high = _RANGES[name]
        if _INT.fullmatch(raw) and low <= int(raw) <= high:
            row[name] = int(raw)
        else:
            row[name], ok = None, False
    raw = row["sale_date"]
    if raw is not None:
        value = _date(raw) if _DATE.fullmatch(raw) else None
        ok = ok and value is not None
        row["sale_date"] = value
    return row, not ok


def lenient(line: str):
    fields = (split(line) + [None] * 9)[:9]
    row = dict(zip(FIELDS, fields))
    raw = row["sale_date"]
    match = _LENIENT_DATE.fullmatch(raw) if raw is not None else None
    value = None
    if match:
        try:
            value = dt.date(int(match[1]), int(match[2]), int(match[3]))
        except ValueError:
            value = None
    row["sale_date"] = value
    raw = row["amount"]
    amount = None
    if raw is not None:
        match = _LENIENT_NUMBER.fullmatch(raw.strip(" "))
        if match and -2**63 <= int(match[1]) <= 2**63 - 1:
            amount = int(match[1])
    row["amount"] = amount
    return row


def data_rows(data_dir: str):
    for batch_id, file_name, received_at, line_no, line in feed_lines(data_dir):
        if line_no > 1 and line != "":
            yield batch_id, file_name, received_at, line_no, line
