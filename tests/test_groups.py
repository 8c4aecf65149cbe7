"""Group closure agrees with a breadth-first walk, cycles and gaps included."""

from __future__ import annotations

from zonewarden.operators import resolve

SCHEMA = (
    "object_id string, device string, name string, type string, "
    "objects array<struct<name: string, id: string, type: string>>, "
    "literals array<struct<type: string, value: string, protocol: string, port: string>>"
)


def _o(name, typ="Network"):
    return (name, "id-" + name, typ)


# Made-up groups of two devices.
GROUPS = [
    ("g1", "fw1", "A", "NetworkGroup", [_o("h1"), _o("B", "NetworkGroup")], [("Host", "10.0.0.1", None, None)]),
    ("g2", "fw1", "B", "NetworkGroup", [_o("h2"), _o("C", "NetworkGroup")], None),
    ("g3", "fw1", "C", "NetworkGroup", [_o("h3"), _o("A", "NetworkGroup")], None),  # cycle A-B-C-A
    ("g4", "fw1", "D", "NetworkGroup", [_o("Gone", "NetworkGroup"), _o("h4")], None),  # dangling group
    ("g5", "fw1", "E", "NetworkGroup", [], None),  # empty
    ("g6", "fw2", "A", "NetworkGroup", [_o("x1")], None),  # same name, other device
    ("g7", "fw1", "P", "PortObjectGroup", [_o("https", "ProtocolPortObject")], [("PortLiteral", None, "6", "8443")]),
]


def _walk(device, kind, name):
    by = {(g[1], g[3], g[2]): g for g in GROUPS}
    seen, todo, leaves = set(), [name], set()
    while todo:
        n = todo.pop()
        if n in seen:
            continue
        seen.add(n)
        g = by.get((device, kind, n))
        if g is None:
            continue
        for m in g[4]:
            if "Group" in m[2]:
                todo.append(m[0])
            else:
                leaves.add(m[0])
    return seen, leaves


def test_expand_groups(spark):
    df = spark.createDataFrame(GROUPS, SCHEMA)
    got = {(r["device"], r["name"]): r for r in resolve.expand_groups(df).collect()}
    assert len(got) == len(GROUPS)
    for g in GROUPS:
        if g[3] != "NetworkGroup":
            continue
        seen, leaves = _walk(g[1], g[3], g[2])
        lits = set()
        for s in seen:
            for h in GROUPS:
                if (h[1], h[3], h[2]) == (g[1], g[3], s) and h[5]:
                    lits |= {lit[1] for lit in h[5]}
        r = got[(g[1], g[2])]
        assert list(r["leaves"]) == sorted(leaves | lits), g[2]
    assert got[("fw1", "A")]["cyclic"] and got[("fw1", "C")]["cyclic"]
    assert not got[("fw1", "D")]["cyclic"]
    assert got[("fw1", "D")]["missing"] == 1
    assert list(got[("fw1", "E")]["leaves"]) == []
    assert list(got[("fw2", "A")]["leaves"]) == ["x1"]
    assert list(got[("fw1", "P")]["leaves"]) == ["TCP:8443", "https"]
