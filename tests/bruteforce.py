"""Row-at-a-time versions of the history loads, straight from their definitions:
extracts one by one, rows one by one.  Used only to check the set-based jobs."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

OPEN = dt.datetime(9999, 12, 31)
_INT = re.compile(r"^[+-]?[0-9]+$")


def md5_key(x):
    return None if x is None else hashlib.md5(("HH" + x).encode()).hexdigest()


def int_or_none(text):
    if text is None:
        return None
    s = text.strip()
    if not _INT.match(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def _bad(text):
    return text is not None and int_or_none(text) is None


def _too_long(s, n):
    return s is not None and len(s.rstrip(" ")) > n


def _cut(s, n):
    return s[:n] if s is not None and len(s) > n else s


def map_row(r, emp_keys, cur_keys, loc_keys, strict):
    sal = r["salary"] or {}
    emp = (r["employer"] or {}).get("id")
    area = (r["area"] or {}).get("id")
    cur = sal.get("currency")
    reasons = []
    if r["id"] is None:
        reasons.append("missing_id")
    if emp is None:
        reasons.append("missing_employer")
    if area is None:
        reasons.append("missing_area")
    if _bad(sal.get("from")):
        reasons.append("bad_salary_from")
    if _bad(sal.get("to")):
        reasons.append("bad_salary_to")
    if _too_long(r["name"], 100):
        reasons.append("name_too_long")
    if _too_long(r["alternate_url"], 200):
        reasons.append("url_too_long")
    if emp is not None and md5_key(emp) not in emp_keys:
        reasons.append("unknown_employer")
    if cur is not None and md5_key(cur) not in cur_keys:
        reasons.append("unknown_currency")
    if area is not None and md5_key(area) not in loc_keys:
        reasons.append("unknown_area")
    name, url = r["name"], r["alternate_url"]
    if not strict:
        name = "None" if name is None else name
        url = "None" if url is None else url
    gross = sal.get("gross")
    row = {
        "processed_dt": r["load_ts"].date(),
        "source": "HH",
        "vacancy_id": r["id"],
        "vacancy_rk": md5_key(r["id"]),
        "vacancy_name": _cut(name, 100),
        "vacancy_url": _cut(url, 200),
        "vacancy_sal_from": int_or_none(sal.get("from")),
        "vacancy_sal_to": int_or_none(sal.get("to")),
        "employer_rk": md5_key(emp),
        "currency_rk": md5_key(cur),
        "location_rk": md5_key(area),
        "vacancy_sal_gross_flg": None if gross is None else (1 if gross else 0),
    }
    return row, reasons


TRACKED = ["vacancy_id", "vacancy_rk", "vacancy_name", "vacancy_url", "vacancy_sal_from",
           "vacancy_sal_to", "currency_rk", "location_rk", "vacancy_sal_gross_flg"]


def load_history(feed, hist, emp_keys, cur_keys, loc_keys, strict=False, stats=None):
    """feed, hist: lists of dicts.  Key sets may be functions of the extract time.
    Returns the final history as a list of dicts."""
    tracked = TRACKED + (["employer_rk"] if strict else [])
    versions = {}
    for h in hist:
        versions.setdefault(h["vacancy_rk"], []).append(dict(h))
    extracts = sorted({r["load_ts"] for r in feed})
    by_ext = {}
    for r in feed:
        by_ext.setdefault(r["load_ts"], []).append(r)
    for ts in extracts:
        known_keys = {k for k, vs in versions.items() if vs}
        st = {"rows_in": len(by_ext[ts]), "rows_rejected": 0, "versions_inserted": 0, "versions_closed": 0,
              "keys_new": set()}
        mapped = []
        keys_at = [k(ts) if callable(k) else k for k in (emp_keys, cur_keys, loc_keys)]
        for r in by_ext[ts]:
            row, reasons = map_row(r, *keys_at, strict)
            if reasons:
                st["rows_rejected"] += 1
            if not reasons:
                # Rows saved at the same position are ordered by their state, NULLs first.
                tie = tuple((row[c] is not None, row[c]) for c in tracked)
                mapped.append(((r["search_text"], r["page"], r["position"], tie), row))
        k = {}
        for _, row in sorted(mapped, key=lambda x: x[0]):
            key = row["vacancy_rk"]
            vs = versions.setdefault(key, [])
            state = tuple(row[c] for c in tracked)
            if strict:
                latest = max(vs, key=lambda v: v["valid_from_dttm"]) if vs else None
                if latest is not None and tuple(latest[c] for c in tracked) == state:
                    continue
            else:
                if any(tuple(v[c] for c in tracked) == state for v in vs):
                    continue
            n = k.get(key, 0)
            k[key] = n + 1
            row["valid_from_dttm"] = ts + dt.timedelta(microseconds=n)
            row["valid_to_dttm"] = OPEN
            vs.append(row)
            st["versions_inserted"] += 1
            if key not in known_keys:
                st["keys_new"].add(key)
        if not strict:
            for key, vs in versions.items():
                if len(vs) >= 2:
                    vs.sort(key=lambda v: v["valid_from_dttm"], reverse=True)
                    if vs[1]["valid_to_dttm"] == OPEN:
                        vs[1]["valid_to_dttm"] = ts + dt.timedelta(minutes=1)
                        st["versions_closed"] += 1
        if stats is not None:
            st["keys_new"] = len(st["keys_new"])
            stats[ts] = st
    if strict:
        for vs in versions.values():
            vs.sort(key=lambda v: v["valid_from_dttm"])
            for a, b in zip(vs, vs[1:]):
                a["valid_to_dttm"] = b["valid_from_dttm"]
            if vs:
                vs[-1]["valid_to_dttm"] = OPEN
    return [v for vs in versions.values() for v in vs]


def _decimal(text):
    from decimal import Decimal, InvalidOperation

    if text is None:
        return None
    t = text.strip()
    if not re.match(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$", t):
        return None
    try:
        return Decimal(t)
    except InvalidOperation:
        return None


def location_keys_after_load(tree, stored_locations):
    keys = {r["location_rk"] for r in stored_locations}

    def visit(node, depth):
        if node is None or depth > 3:
            return
        if node["id"] is not None and not _too_long(node["name"] if node["name"] is not None else "None", 100):
            keys.add(md5_key(node["id"]))
        for child in node.get("areas") or []:
            visit(child, depth + 1)

    for root in tree:
        visit(root, 1)
    return keys


def first_valid_currency(snapshots):
    from decimal import ROUND_HALF_UP, Decimal

    first = {}
    for s in snapshots:
        for e in s["currency"] or []:
            rate = _decimal(e["rate"])
            if e["code"] is None or rate is None or rate == 0:
                continue
            if abs((Decimal(1) / rate).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) >= 1000:
                continue
            if _too_long(e["name"], 50):
                continue
            k = md5_key(e["code"])
            first[k] = min(first.get(k, s["fetched_at"]), s["fetched_at"])
    return first


def first_valid_employer(docs, loc_keys):
    first = {}
    for d in docs:
        area = (d["area"] or {}).get("id")
        if d["id"] is None or area is None or md5_key(area) not in loc_keys:
            continue
        if _too_long(d["name"], 100) or _too_long(d["site_url"], 150):
            continue
        k = md5_key(d["id"])
        first[k] = min(first.get(k, d["fetched_at"]), d["fetched_at"])
    return first


def keys_at(stored_keys, first_seen):
    return lambda ts: stored_keys | {k for k, t in first_seen.items() if t <= ts}
