"""Policy export: expansion size and network-boundary filtering against brute force."""

from __future__ import annotations

import ipaddress
import itertools

from zonewarden.operators import export

SCHEMA = "device string, position long, name string, action string, src array<string>, dst array<string>, ports array<string>"
# Made-up resolved rules.
RULES = [
    ("fw1", 1, "r1", "ALLOW", ["10.1.1.1", "10.1.1.1", "10.2.0.0/16"], ["any"], ["TCP:443", "UDP:53", "TCP:1-9"]),
    ("fw1", 2, "r2", "BLOCK", ["192.0.2.7"], ["10.9.9.9", "web"], ["any", "TCP:any", "TCP:x"]),
    ("fw2", 1, "r1", "ALLOW", [], ["10.1.1.1"], ["TCP:80"]),  # empty list: no rows
]


def test_explode_rules_product(spark):
    out = export.explode_rules(spark.createDataFrame(RULES, SCHEMA)).collect()
    want = set()
    for dev, pos, _, _, s, d, p in RULES:
        want |= {(dev, pos, a, b, c) for a, b, c in itertools.product(set(s), set(d), set(p))}
    got = [(r["device"], r["position"], r["src"], r["dst"], r["port"]) for r in out]
    assert len(got) == len(set(got)) == len(want)
    assert set(got) == want
    bounds = {r["port"]: (r["protocol"], r["lo"], r["hi"]) for r in out}
    assert bounds["TCP:443"] == ("TCP", 443, 443)
    assert bounds["TCP:1-9"] == ("TCP", 1, 9)
    assert bounds["any"] == ("any", 0, 65535)
    assert bounds["TCP:any"] == ("TCP", 0, 65535)
    assert bounds["TCP:x"][1:] == (None, None)


def test_only_flows_across_the_boundary_are_built(spark):
    rules = spark.createDataFrame(RULES, SCHEMA)
    nets = ["10.0.0.0/8"]
    inside_net = ipaddress.ip_network(nets[0])

    def inside(v):
        try:
            return ipaddress.ip_network(v, strict=False).subnet_of(inside_net)
        except (ValueError, TypeError):
            return False

    rows = export.explode_rules(rules).collect()
    for side, keep in (
        (None, lambda s, d: inside(s) != inside(d)),
        ("src", lambda s, d: inside(s) and not inside(d)),
        ("dst", lambda s, d: inside(d) and not inside(s)),
    ):
        got = sorted((r["src"], r["dst"], r["port"]) for r in export.explode_rules(export.crossing_rules(rules, nets, side)).collect())
        want = sorted((r["src"], r["dst"], r["port"]) for r in rows if keep(r["src"], r["dst"]))
        assert got == want, side
