"""Plain-Python versions of jobs without a SQL definition, for brute-force comparison."""

from __future__ import annotations

import csv
import datetime as dt
import re

_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
_REV = re.compile(r"-?[0-9]+")
_CUT = re.compile(r"[0-9]{4}.*", re.S)


def clean(t):
    if t is None:
        return None
    return _CUT.sub("", t, count=1).strip()


def parse_line(line: str):
    """(fields, reason) of one delivered data line, following the loading rules."""
    if line.count('"') % 2 == 1:
        return None, "bad_quote"
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False))
    if len(fields) != 6:
        return None, "field_count"
    fields = [f if f != "" else None for f in fields]
    date = fields[1]
    if date is not None:
        try:
            if not _DATE.fullmatch(date):
                raise ValueError
            date = dt.date.fromisoformat(date)
        except ValueError:
            return None, "bad_date"
    rev = fields[3]
    if rev is not None:
        if not _REV.fullmatch(rev) or not -(2**63) <= int(rev) < 2**63:
            return None, "bad_revenue"
        rev = int(rev)
    return (fields[0], date, fields[2], rev, fields[4], fields[5]), None


def load_lines(lines):
    """(valid rows, quarantine) from (file_name, line_number, line, received_at) tuples."""
    valid, bad = [], []
    for file_name, number, line, received in lines:
        if number == 1 or line == "":
            continue
        row, reason = parse_line(line)
        if reason:
            bad.append((file_name, number, line, reason))
        else:
            valid.append((file_name, number, received) + row)
    return valid, bad


def merge(revenues, valid):
    latest = {}
    for file_name, number, received, *row in valid:
        if row[0] is None:
            continue
        key = (received, file_name, number)
        if row[0] not in latest or key > latest[row[0]][0]:
            latest[row[0]] = (key, tuple(row))
    kept = [r for r in revenues if r[0] not in latest]
    return kept + [v[1] for v in latest.values()]


def daily_late(valid, lateness=7):
    """The file-by-file lateness classification, literally."""
    files = sorted({(v[2], v[0]) for v in valid})
    by_file = {f: sorted((v for v in valid if (v[2], v[0]) == f), key=lambda v: v[1]) for f in files}
    kept_ids, max_kept, out = set(), None, []
    for f in files:
        mark = None if max_kept is None else max_kept - dt.timedelta(days=lateness)
        file_max = None
        for v in by_file[f]:
            rid, date, revenue = v[3], v[4], v[6]
            if date is None or (mark is not None and date < mark):
                out.append((date, "late", revenue))
            elif rid is not None and rid in kept_ids:
                out.append((date, "repeat", revenue))
            else:
                out.append((date, "kept", revenue))
                if rid is not None:
                    kept_ids.add(rid)
                file_max = date if file_max is None or date > file_max else file_max
        if file_max is not None and (max_kept is None or file_max > max_kept):
            max_kept = file_max
    summary = {}
    for date, status, revenue in out:
        s = summary.setdefault(date, [0, 0, 0])
        if status == "kept":
            s[0] += 1
            s[1] += revenue or 0
        elif status == "late":
            s[2] += 1
    return {(d, a, b, c) for d, (a, b, c) in summary.items()}


def title_totals(valid):
    latest, loose = {}, []
    for file_name, number, received, *row in valid:
        key = (received, file_name, number)
        if row[0] is None:
            loose.append(row)
        elif row[0] not in latest or key > latest[row[0]][0]:
            latest[row[0]] = (key, row)
    rows = loose + [v[1] for v in latest.values()]
    totals = {}
    for r in rows:
        t = totals.setdefault(clean(r[2]), [0, None])
        t[0] += 1
        if r[3] is not None:
            t[1] = (t[1] or 0) + r[3]
    return {(k, a, b) for k, (a, b) in totals.items()}
