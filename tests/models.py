"""Row-by-row models of the admission rules, written as plainly as possible."""

from __future__ import annotations

import datetime as dt


def admit_row_by_row(members, subs, classes, bookings, plans, requests, today: dt.date, with_limit: bool):
    """members: ids; subs: (id, member, plan, start, end, status); classes: id -> (capacity, start);
    bookings: (member, class, status); plans: id -> class_limit; requests: (seq, member, class)."""
    eligible = {m for (_, m, _, _, end, status) in subs if status == "activa" and end >= today}
    latest_end = {}
    for (_, m, _, _, end, _) in subs:
        latest_end[m] = max(latest_end.get(m, end), end)
    current = {}
    for (sid, m, p, _, end, status) in subs:
        if end == latest_end[m] and status == "activa" and end >= today:
            if m not in current or sid > current[m][0]:
                current[m] = (sid, p)
    taken, per_month, pairs = {}, {}, set()
    for (m, c, status) in bookings:
        pairs.add((m, c))
        if status == "confirmada":
            taken[c] = taken.get(c, 0) + 1
            if c in classes:
                key = (m, classes[c][1].year, classes[c][1].month)
                per_month[key] = per_month.get(key, 0) + 1
    seen, out = set(), {}
    for seq, m, c in sorted(set(requests)):
        if seq in out:
            continue
        if m not in eligible:
            o = "no_subscription"
        elif m not in members or c not in classes:
            o = "missing_parent"
        elif taken.get(c, 0) >= classes[c][0]:
            o = "class_full"
        elif (m, c) in pairs or (m, c) in seen:
            o = "duplicate"
        else:
            o = "accepted"
            limit = plans.get(current[m][1]) if with_limit and m in current else None
            key = (m, classes[c][1].year, classes[c][1].month)
            if limit is not None and per_month.get(key, 0) >= limit:
                o = "class_limit"
        if o == "accepted":
            taken[c] = taken.get(c, 0) + 1
            key = (m, classes[c][1].year, classes[c][1].month)
            per_month[key] = per_month.get(key, 0) + 1
        seen.add((m, c))
        out[seq] = o
    return out
