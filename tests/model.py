"""A plain-Python model of the inventory rules, used as a brute-force oracle.

It reads the topic tables with PyArrow and folds over the records one by one,
with no Spark involved, so the Spark plans can be checked against it.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import unicodedata
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def wrap(n: int) -> int:
    return (n + 2**31) % 2**32 - 2**31


def _reject(_text):
    raise ValueError("non-numeric constant")


def parse_object(raw):
    """The JSON object in the bytes, or None unless they hold exactly one object."""
    if raw is None:
        return None
    text = bytes(raw).decode("utf-8", "replace")
    try:
        obj = json.loads(text, parse_constant=_reject, parse_float=Decimal)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def decode_key(raw):
    obj = parse_object(raw)
    if obj is None:
        return None, None
    city, product = obj.get("city"), obj.get("product")
    if isinstance(city, str) and isinstance(product, str):
        return city, product
    return None, None


def decode_number(raw, member):
    obj = parse_object(raw)
    if obj is None:
        return None
    v = obj.get(member)
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, (str, Decimal)):
        try:
            d = Decimal(v)
        except InvalidOperation:
            return None
        if not d.is_finite() or d != d.to_integral_value():
            return None
        n = int(d)
    else:
        return None
    return n if INT_MIN <= n <= INT_MAX else None


MEMBER = {"change_records": "change", "stock_records": "amount", "total_records": "change"}


def micros(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def load(data_dir: str, table: str):
    """Unique records of a table, in table order, decoded."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        rid = (r["partition"], r["offset"])
        if rid in seen:
            continue
        seen.add(rid)
        city, product = decode_key(r["key"])
        out.append(
            dict(
                topic=r["topic"], partition=r["partition"], offset=r["offset"],
                timestamp=r["timestamp"], ts=micros(r["timestamp"]), key=r["key"], value=r["value"],
                city=city, product=product,
                qty=decode_number(r["value"], MEMBER[table]), has_value=r["value"] is not None,
            )
        )
    return out


def raw_rows(data_dir: str, table: str):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def valid_changes(changes, before=None):
    return [
        r for r in changes
        if r["city"] is not None and r["qty"] is not None and (before is None or r["ts"] < before)
    ]


def sums(changes, before=None):
    exact = collections.defaultdict(int)
    for r in valid_changes(changes, before):
        exact[(r["city"], r["product"])] += r["qty"]
    return dict(exact)


def latest(records, before=None):
    """Per key, the record with the largest offset."""
    best = {}
    for r in records:
        if r["city"] is None or (before is not None and r["ts"] >= before):
            continue
        k = (r["city"], r["product"])
        if k not in best or r["offset"] > best[k]["offset"]:
            best[k] = r
    return best


def combine(total, amount):
    if total is not None and amount is not None:
        return wrap(total + amount)
    return total if total is not None else amount


def levels(changes, stock, before=None):
    """(city, product) -> (total, amount, level), for keys with a total or live amount."""
    exact = sums(changes, before)
    last = latest(stock, before)
    out = {}
    for k in set(exact) | set(last):
        total = wrap(exact[k]) if k in exact else None
        amount = last[k]["qty"] if k in last else None
        if total is None and amount is None:
            continue
        out[k] = (total, amount, combine(total, amount))
    return out


def table_levels(totals, stock):
    lt, ls = latest(totals), latest(stock)
    out = {}
    for k in set(lt) | set(ls):
        total = lt[k]["qty"] if k in lt else None
        amount = ls[k]["qty"] if k in ls else None
        if total is None and amount is None:
            continue
        out[k] = (total, amount, combine(total, amount))
    return out


def status(r, as_table):
    if r["city"] is None:
        s = "bad_key"
    elif not r["has_value"]:
        s = "tombstone"
    elif r["qty"] is None:
        s = "bad_value"
    else:
        s = "ok"
    return s, (s != "bad_key") if as_table else (s == "ok")


def running_totals(changes):
    by_key = collections.defaultdict(list)
    for r in valid_changes(changes):
        by_key[(r["city"], r["product"])].append(r)
    out = []
    for rows in by_key.values():
        total = 0
        for r in sorted(rows, key=lambda r: (r["offset"], r["partition"])):
            total = wrap(total + r["qty"])
            out.append((r["partition"], r["offset"], r["timestamp"], r["city"], r["product"], total))
    return out


def level_history(changes, stock):
    """The literal merge: take the side whose next record has the smaller timestamp."""
    cs = collections.defaultdict(list)
    ss = collections.defaultdict(list)
    for r in valid_changes(changes):
        cs[(r["city"], r["product"])].append(r)
    for r in stock:
        if r["city"] is not None:
            ss[(r["city"], r["product"])].append(r)
    out = []
    for k in set(cs) | set(ss):
        a = sorted(ss[k], key=lambda r: (r["offset"], r["partition"]))
        b = sorted(cs[k], key=lambda r: (r["offset"], r["partition"]))
        i = j = 0
        total, has_total, amount = 0, False, None
        while i < len(a) or j < len(b):
            if j >= len(b) or (i < len(a) and a[i]["ts"] <= b[j]["ts"]):
                r = a[i]
                i += 1
                before = amount
                amount = r["qty"]
                if r["qty"] is None and before is None and not has_total:
                    continue
            else:
                r = b[j]
                j += 1
                total, has_total = wrap(total + r["qty"]), True
            level = combine(total if has_total else None, amount)
            out.append((r["topic"], r["partition"], r["offset"], r["timestamp"], k[0], k[1], level))
    return out


def normal_form(text):
    return unicodedata.normalize("NFC", text).strip().lower()
