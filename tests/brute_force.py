"""Plain-Python statement of the delivered-file rules, used to check the Spark jobs.

It shares no code with the library: lines are split by Python's csv module
and values are checked with ``re`` and ``datetime``.
"""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

KINDS = {
    "user_order_log": {"id": "id", "uniq_id": "uuid", "date_time": "ts", "city_id": "int",
                       "city_name": "text", "customer_id": "bigint", "first_name": "text",
                       "item_id": "int", "item_name": "text", "last_name": "text",
                       "payment_amount": "money", "quantity": "bigint"},
    "user_activity_log": {"id": "id", "uniq_id": "uuid", "date_time": "ts", "action_id": "bigint",
                          "customer_id": "bigint", "quantity": "bigint"},
    "customer_research": {"date_id": "date_or_ts", "category_id": "int", "geo_id": "int",
                          "sales_qty": "int", "sales_amt": "money"},
}
LIMITS = {"int": 2**31, "bigint": 2**63, "id": 2**63}


def files(rows):
    """{(report_id, file_name): {line_no: line}} with each line once."""
    out = defaultdict(dict)
    for r in rows:
        out[(r["report_id"], r["file_name"])][r["line_no"]] = r["line"]
    return out


def split(line: str) -> list[str]:
    return next(csv.reader([line]))


def as_int(v: str, kind: str):
    if not re.fullmatch(r"[+-]?[0-9]+(\.0)?", v):
        return None
    n = int(v[:-2] if v.endswith(".0") else v)
    return n if -LIMITS[kind] <= n < LIMITS[kind] else None


def as_money(v: str):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v):
        return None
    d = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < Decimal(10) ** 12 else None


def as_ts(v: str, date_key: bool):
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?", v):
        main, _, frac = v.partition(".")
        try:
            ts = datetime.strptime(main, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return ts.replace(microsecond=int((frac + "000000")[:6])) if frac else ts
    if date_key and re.fullmatch(r"[0-9]{8}", v):
        try:
            return datetime.strptime(v, "%Y%m%d")
        except ValueError:
            return None
    return None


def convert(v, kind):
    """Typed value, or the string 'BAD' when a non-empty value breaks its rule."""
    if v is None or v == "":
        return None
    if kind in ("int", "bigint", "id"):
        out = as_int(v, kind)
    elif kind == "money":
        out = as_money(v)
    elif kind in ("ts", "date_or_ts"):
        out = as_ts(v, kind == "date_or_ts")
    elif kind == "uuid":
        out = v.lower() if re.fullmatch(r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", v) else None
    else:
        return "BAD" if len(v) > 100 else v
    return "BAD" if out is None else out


REASON = {"int": "bad_integer", "bigint": "bad_integer", "money": "bad_decimal", "ts": "bad_timestamp",
          "date_or_ts": "bad_timestamp", "uuid": "bad_uuid", "text": "text_too_long"}


def parsed(rows):
    """Yields (report_id, file_name, table, line_no, header, fields) for every data line."""
    for (report, name), lines in files(rows).items():
        table = name[:-4]
        if table not in KINDS or 0 not in lines:
            continue
        header = split(lines[0])
        for no, line in sorted(lines.items()):
            if no > 0:
                yield report, name, table, no, header, split(line)


def rejects(rows) -> Counter:
    out = Counter()
    ids = defaultdict(Counter)
    good = []
    for report, name, table, no, header, fields in parsed(rows):
        if len(fields) != len(header):
            out[(report, name, no, "field_count")] += 1
            continue
        values = dict(zip(header, fields))
        kinds = KINDS[table]
        reasons = set()
        for col, kind in kinds.items():
            if kind == "id" or col not in values:
                continue
            if convert(values[col], kind) == "BAD":
                reasons.add(REASON[kind])
        if "id" in kinds:
            raw = values.get("id")
            ids[(report, name)][convert(raw, "id")] += 1
            if raw in (None, "") or convert(raw, "id") == "BAD":
                reasons.add("bad_id")
        good.append((report, name, no, values.get("id"), reasons))
    for report, name, no, raw, reasons in good:
        if raw not in (None, "") and convert(raw, "id") != "BAD" and ids[(report, name)][convert(raw, "id")] > 1:
            reasons.add("bad_id")
        for reason in reasons:
            out[(report, name, no, reason)] += 1
    return out


def cells(rows, drop_first: bool = False) -> Counter:
    out = Counter()
    for (report, name), lines in files(rows).items():
        if 0 not in lines:
            continue
        header = split(lines[0])
        for no, line in lines.items():
            if no == 0:
                continue
            fields = split(line)
            for i, col in enumerate(header):
                if drop_first and i == 0:
                    continue
                v = fields[i] if i < len(fields) else None
                out[(report, name, no, col, v if v != "" else None)] += 1
    return out
