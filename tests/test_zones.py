"""Zone lookups agree with a brute-force scan of every route."""

from __future__ import annotations

import ipaddress
import random


from zonewarden.operators import zones

ZONES = ["inside", "dmz", "DMZ-Legacy", "Staging", "mgmt"]


def _routes(rng):
    rows = [("fw1", "0.0.0.0/0", "outside")]  # ignored by lookups
    for _ in range(60):
        ln = rng.choice([8, 12, 16, 16, 20, 24, 24, 28, 30, 32])
        addr = rng.randrange(10 << 24, 11 << 24)
        net = ipaddress.ip_network((addr, ln), strict=False)
        rows.append((rng.choice(["fw1", "fw2"]), str(net), rng.choice(ZONES)))
    # Two routes for one prefix with different zones: the first zone in text order wins.
    rows += [("fw1", "10.9.9.0/24", "inside"), ("fw1", "10.9.9.0/24", "dmz")]
    return rows


def _route_frame(spark, rows):
    data = []
    for dev, cidr, zone in rows:
        n = ipaddress.ip_network(cidr)
        data.append((dev, cidr, zone, int(n.network_address), n.prefixlen))
    return spark.createDataFrame(data, "device string, net string, zone string, lo long, len int")


def _usable(rows):
    return [(d, ipaddress.ip_network(c), z) for d, c, z in rows if not c.startswith("0.0.0.0")]


def test_host_zones_longest_prefix(spark):
    rng = random.Random(7)
    rows = _routes(rng)
    hosts = [("fw1", "10.9.9.7"), ("fw2", "192.0.2.1"), ("fw1", "any")]
    for _ in range(300):
        hosts.append((rng.choice(["fw1", "fw2", "fw3"]), str(ipaddress.ip_address(rng.randrange(10 << 24, 11 << 24)))))
    hosts = sorted(set(hosts))
    hdf = spark.createDataFrame(
        [(d, v, "any" if v == "any" else "host", None if v == "any" else int(ipaddress.ip_address(v))) for d, v in hosts],
        "device string, value string, kind string, lo long",
    )
    got = {(r["device"], r["value"]): r["zone"] for r in zones.host_zones(hdf, _route_frame(spark, rows)).collect()}
    usable = _usable(rows)
    for d, v in hosts:
        if v == "any":
            exp = "any"
        else:
            ip = ipaddress.ip_address(v)
            cands = [(n.prefixlen, z) for dd, n, z in usable if dd == d and ip in n]
            exp = min(cands, key=lambda c: (-c[0], c[1]))[1] if cands else zones.DEFAULT_LAST_RESORT
        assert got[(d, v)] == exp, (d, v)
    assert len(got) == len(hosts)


def test_subnet_zones_contain_or_inside(spark):
    rng = random.Random(11)
    rows = _routes(rng)
    nets = set()
    for _ in range(200):
        ln = rng.choice([8, 10, 16, 20, 24, 26, 31])
        nets.add((rng.choice(["fw1", "fw2"]), str(ipaddress.ip_network((rng.randrange(10 << 24, 11 << 24), ln), strict=False))))
    nets.add(("fw1", "172.16.0.0/12"))
    nets = sorted(nets)
    ndf = spark.createDataFrame(
        [(d, v, int(ipaddress.ip_network(v).network_address), ipaddress.ip_network(v).prefixlen) for d, v in nets],
        "device string, value string, lo long, len int",
    )
    got = {(r["device"], r["value"]): r["zones"] for r in zones.subnet_zones(ndf, _route_frame(spark, rows)).collect()}
    usable = _usable(rows)
    for d, v in nets:
        s = ipaddress.ip_network(v)
        zs = sorted({z for dd, n, z in usable if dd == d and (s.subnet_of(n) or n.subnet_of(s))})
        assert list(got[(d, v)]) == (zs or [zones.DEFAULT_LAST_RESORT]), (d, v)


def test_drop_and_trim(spark):
    df = spark.createDataFrame(
        [(1, ["a", "b"], ["b", "a"]), (2, ["any"], ["any"]), (3, ["a", "b", "c"], ["b"]), (4, ["a"], ["b", "c"])],
        "row_id int, src_zones array<string>, dst_zones array<string>",
    )
    dropped = {r["row_id"]: r["dropped"] for r in zones.drop_same_zone(df).collect()}
    assert dropped == {1: True, 2: True, 3: False, 4: False}
    trimmed = {r["row_id"]: (list(r["src_zones"]), list(r["dst_zones"])) for r in zones.trim_shared_zones(df).collect()}
    assert trimmed[3] == (["a", "c"], ["b"])
    assert trimmed[4] == (["a"], ["b", "c"])
    assert trimmed[1] == (["a", "b"], ["b", "a"])


def test_override_zones(spark):
    # Made-up overrides, including an unknown side and a missing request.
    req = spark.createDataFrame([(1,), (2,)], "row_id long")
    ov = spark.createDataFrame(
        [(1, 1, " Source ", "inside"), (2, 1, "source", "dmz"), (3, 1, "DESTINATION", " ANY "),
         (4, 2, "sideways", "x"), (5, 9, "source", "ghost")],
        "override_id long, request_row_id long, side string, zone string",
    )
    got = {(r["row_id"], r["side"]): list(r["zones"]) for r in zones.override_zones(ov, req).collect()}
    assert got == {(1, "source"): ["dmz", "inside"], (1, "destination"): ["any"]}
