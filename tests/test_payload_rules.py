"""Payload decoding checked against a plain-Python reading of the rules,
on the landed sample tables (small enough to decode in one process)."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from quotelake import tables as T
from quotelake.operators import decode
from quotelake.plans import queries
from tests.compare import spark_rows


def _no_constants(token):
    raise ValueError(token)


def _payloads(folder):
    rows = pq.read_table(os.path.join(folder, "payloads.parquet")).to_pylist()
    return list({r["payload_id"]: r for r in rows}.values())


def _reason(row):
    try:
        v = json.loads(row["body"], parse_constant=_no_constants)
    except ValueError:
        return "unparsable", None
    if isinstance(v, dict) and "status" in v:
        return "error_response", None
    if row["endpoint"] == "markets":
        ok = isinstance(v, list) and all(isinstance(e, dict) for e in v)
        return (None, v) if ok else ("wrong_shape", None)
    if not isinstance(v, dict) or any(k not in v for k in decode.CHART_LISTS):
        return "missing_list", None
    for k in decode.CHART_LISTS:
        items = v[k]
        if not isinstance(items, list) or not all(isinstance(e, list) and len(e) == 2
                                                   for e in items):
            return "wrong_shape", None
    return None, v


def _canonical(value):
    """JSON text with sorted keys and every number as a float, so that 1 and
    1.0 compare equal as parsed JSON values."""
    def norm(v):
        if isinstance(v, dict):
            return {k: norm(x) for k, x in v.items()}
        if isinstance(v, list):
            return [norm(x) for x in v]
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
        return v
    return json.dumps(norm(value), sort_keys=True)


def _utc_date(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).date().isoformat()


def _num(x):
    return None if x is None or isinstance(x, bool) else float(x)


def rule_history(folder):
    out = []
    for row in _payloads(folder):
        reason, v = _reason(row)
        if reason or row["endpoint"] != "market_chart":
            continue
        caps = {int(ms): _num(val) for ms, val in v["market_caps"]}
        vols = {int(ms): _num(val) for ms, val in v["total_volumes"]}
        for pos, (ms, price) in enumerate(v["prices"]):
            ms = int(ms)
            out.append((row["payload_id"], row["asset_id"], _utc_date(ms), _num(price),
                        caps.get(ms), vols.get(ms), row["vs_currency"], ms, pos,
                        row["fetched_at"]))
    return out


def _same(a, b):
    def key(r):
        return tuple((v is None, str(v)) for v in r)
    a, b = sorted(a, key=key), sorted(b, key=key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                assert math.isclose(p, q, rel_tol=1e-12), (x, y)
            else:
                assert p == q, (x, y)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_quarantine_reasons_match(spark, folder):
    want = [(r["payload_id"], _reason(r)[0]) for r in _payloads(folder) if _reason(r)[0]]
    got = spark_rows(queries.quarantine_bad_payloads(spark, folder).select("payload_id", "reason"))
    _same(got[1], want)


def test_alignment_audit_matches(spark, folder):
    want = []
    for row in _payloads(folder):
        reason, v = _reason(row)
        if reason or row["endpoint"] != "market_chart":
            continue
        prices = [int(ms) for ms, _ in v["prices"]]
        cap_ms = [int(ms) for ms, _ in v["market_caps"]]
        vol_ms = [int(ms) for ms, _ in v["total_volumes"]]
        ps = set(prices)
        want.append((row["payload_id"], row["asset_id"], row["vs_currency"], len(prices),
                     sum(1 for m in prices if m in set(cap_ms)),
                     sum(1 for m in prices if m in set(vol_ms)),
                     len(set(cap_ms) - ps), len(set(vol_ms) - ps),
                     sum(1 for m in set(cap_ms) if cap_ms.count(m) > 1)
                     + sum(1 for m in set(vol_ms) if vol_ms.count(m) > 1)))
    _same(spark_rows(queries.chart_alignment_audit(spark, folder))[1], want)


def test_landed_snapshot_rows_match(spark, folder):
    want = []
    for row in _payloads(folder):
        reason, v = _reason(row)
        if reason or row["endpoint"] != "markets":
            continue
        fetched = row["fetched_at"].astimezone(dt.timezone.utc)
        for e in v:
            text = [e.get(k) if isinstance(e.get(k), str) else None for k in ("id", "symbol",
                                                                               "name")]
            nums = [_num(e.get(k)) if not isinstance(e.get(k), (str, dict, list)) else None
                    for k in decode.SNAPSHOT_FIELDS_NUMBER]
            want.append((row["payload_id"], *text, *nums, fetched.isoformat(),
                         row["vs_currency"], _canonical(e),
                         f"{fetched.year:04d}", f"{fetched.month:02d}", f"{fetched.day:02d}"))
    got = [tuple(r[:10]) + (_canonical(json.loads(r[10])),) + tuple(r[11:])
           for r in queries.ingest_market_snapshots(spark, folder).collect()]
    _same(got, want)


def test_tables_load_the_same_rows(spark, folder):
    assert T.load(spark, folder, T.PAYLOADS).count() == pq.read_metadata(
        os.path.join(folder, "payloads.parquet")).num_rows


def rule_fields(folder):
    """Values by endpoint, field and JSON type, from the text's own numbers."""
    out = {}
    for row in _payloads(folder):
        reason, _ = _reason(row)
        if reason:
            continue
        v = json.loads(row["body"], parse_int=lambda _: "integer", parse_float=lambda _: "decimal",
                       object_pairs_hook=lambda pairs: {k: x if type(x) is not str or x in ("integer", "decimal")
                                                        else f"text {x}" for k, x in pairs})
        if row["endpoint"] == "markets":
            values = [item for e in v for item in e.items()]
        else:
            values = [(name, pair[1]) for name in decode.CHART_LISTS for pair in v[name]]
        for name, value in values:
            kind = {type(None): "null", bool: "boolean", list: "array", dict: "object"}.get(
                type(value), value if value in ("integer", "decimal") else "string")
            n, ids, first, last = out.get((row["endpoint"], name, kind), (0, set(), row["fetched_at"], row["fetched_at"]))
            out[row["endpoint"], name, kind] = (n + 1, ids | {row["payload_id"]}, min(first, row["fetched_at"]),
                                                max(last, row["fetched_at"]))
    return {(*k, n, len(ids), first.replace(tzinfo=None), last.replace(tzinfo=None))
            for k, (n, ids, first, last) in out.items()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fields_and_their_types(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    found = {tuple(r) for r in queries.payload_schema_drift(spark, folder).collect()}
    assert len(found) > 10 and found == rule_fields(folder)


def test_whole_and_decimal_numbers_differ(spark):
    # A body made up for the test; it names one field twice.
    body = '[{"a": 5, "b": 5.0, "c": 1e3, "d": null, "A": "5", "e": [1], "f": {"x": 1}, "g": 1, "g": true}, {"a": 12345678901234567890123}]'
    rows = spark.createDataFrame([(1, "markets", None, "usd", None, body)] * 2, "payload_id long, endpoint string, "
                                 "asset_id string, vs_currency string, fetched_at timestamp, body string")
    found = {(r.field, r.json_type): r.n_values for r in decode.payload_fields(rows).collect()}
    assert found == {("a", "integer"): 2, ("b", "decimal"): 1, ("c", "decimal"): 1, ("d", "null"): 1, ("A", "string"): 1,
                     ("e", "array"): 1, ("f", "object"): 1, ("g", "boolean"): 1}
    assert decode.quarantine(rows).count() == 0 and spark.conf.get(decode.REPEATED_NAMES) == "false"
