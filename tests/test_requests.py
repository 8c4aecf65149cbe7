"""Request sheets: port pairs, protocols and row accounting on hand-typed rows."""

from __future__ import annotations

import re

from zonewarden.sources import requests as req

# Made-up bounds as typed into request sheets, including odd ones.
BOUNDS = [
    ("443", "443"), ("8080.0", None), (None, "53"), ("1", "65535"), ("0", "65535"), (" any ", None),
    ("ANY", "any"), (None, None), ("nan", "nan"), ("0", "0"), ("100", "90"), ("70000", None),
    ("http", None), ("any", "443"), ("\t22\t", " 22"), ("1000", "2000"), ("", "80"), ("65535", None),
]


def _clean(b):
    if b is None:
        return None
    t = b.strip()
    if t in ("", "nan"):
        return None
    t = re.sub(r"\.0.*$", "", t).strip()
    return None if t in ("", "nan") else t


def _expected(lo, hi):
    lo, hi = _clean(lo), _clean(hi)

    def wild(b):
        return b is None or b in ("0", "65535") or b.lower() == "any"

    if wild(lo) and wild(hi):
        return "any", 0, 65535, True
    a, b = (lo if lo is not None else hi), (hi if hi is not None else lo)
    if a.isdigit() and b.isdigit() and 0 <= int(a) <= int(b) <= 65535:
        a, b = int(a), int(b)
        return (str(a) if a == b else f"{a}-{b}"), a, b, True
    return None, None, None, False


def test_normalize_ports(spark):
    raw = spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(BOUNDS)],
                                "row_id long, port_range_low string, port_range_high string")
    got = {r["row_id"]: (r["port"], r["lo"], r["hi"], r["valid"]) for r in req.normalize_ports(raw).collect()}
    for i, (lo, hi) in enumerate(BOUNDS):
        assert got[i] == _expected(lo, hi), (lo, hi)


RAW = ("row_id long, device string, sheet string, source string, destination string, service string, "
       "port_range_low string, port_range_high string, protocol string, comments string, policy_name string")


def test_ingest_keeps_every_row_with_first_reason(spark):
    # Made-up request rows, one per reject reason and a few odd accepted ones.
    rows = [
        (1, "fw1", "s", "10.1.2.5/24", "10.2.0.0/16", "web server", "443", None, " tcp ", " add ", None),
        (2, "fw1", "s", None, "10.2.0.1", "x", "443", None, "TCP", None, None),
        (3, "fw1", "s", "nan", "10.2.0.1", "x", "443", None, "TCP", None, None),
        (4, "fw1", "s", "x.y.z.256", "bad", "x", "443", None, "ICMP", None, None),
        (5, "fw1", "s", "10.1.1.1", "10.2.0.1", "x", "443", None, "ICMP", None, None),
        (6, "fw1", "s", "10.1.1.1", "10.2.0.1", "x", "90", "80", "UDP", None, None),
        (7, "fw1", "s", "ANY", "2001:db8::1", "x", None, None, "TCP/UDP", "nan", "batch"),
        (8, "fw1", "s", "10.1.1.1", "10.2.0.1", "x", "443", None, "XTCP", None, None),
    ]
    out = {r["row_id"]: r for r in req.ingest_requests(spark.createDataFrame(rows, RAW)).collect()}
    assert len(out) == len(rows)
    reasons = {k: v["reason"] for k, v in out.items()}
    assert reasons == {1: None, 2: "no_source", 3: "no_source", 4: "bad_source", 5: "bad_protocol",
                       6: "bad_port", 7: None, 8: "bad_protocol"}
    assert out[1]["source"] == "10.1.2.5" and out[1]["destination"] == "10.2.0.0/16"
    assert out[1]["protocol"] == "TCP" and out[1]["port"] == "443" and out[1]["service"] == "web_server"
    assert out[1]["comments"] == "add"
    assert out[7]["source"] == "any" and out[7]["destination"] == "2001:db8::1" and out[7]["port"] == "any"
    assert out[7]["protocol"] == "TCP" and out[7]["comments"] is None and out[7]["policy_name"] == "batch"
    assert out[5]["protocol"] is None and out[5]["port"] == "443"
    assert all((v["status"] == "ok") == (v["reason"] is None) for v in out.values())


def test_split_protocols_accounts_for_every_row(spark):
    rows = [(i, "fw1", "s", "10.0.0.1", "10.0.0.2", None, "1", None, p, None, None)
            for i, p in enumerate(["tcp", " TCP ", "TCP/UDP", "tcp-udp", "ICMP", "ESP", "XTCP", None, "any", "udp"])]
    cleaned = req.clean_requests(spark.createDataFrame(rows, RAW))
    out = {r["row_id"]: (r["protocol"], r["accepted"]) for r in req.split_protocols(cleaned).collect()}
    assert out == {0: ("TCP", True), 1: ("TCP", True), 2: ("TCP", True), 3: ("TCP", True), 4: ("ICM", False),
                   5: ("ESP", False), 6: ("XTC", False), 7: (None, False), 8: ("ANY", True), 9: ("UDP", True)}
