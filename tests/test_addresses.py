"""Address parsing agrees with Python's ``ipaddress`` on typed-by-hand cells."""

from __future__ import annotations

import ipaddress

from zonewarden.functions.addresses import v4_bounds_of_text, with_address
from pyspark.sql import functions as F

# Made-up cells as request sheets deliver them: untrimmed, host bits set, masks,
# IPv6, wildcards in any case, and invalid text.
CELLS = [
    "10.1.2.5/24", "10.1.2.0/24", "10.1.2.3", "10.1.2.3/32", " 10.1.2.0/255.255.255.0",
    "\t10.0.0.0/8", "ANY", " any ", "Any\t", "x.y.z.256", "10.1.2", "10.1.2.0/33", "web server",
    None, "nan", "", "2001:db8::1", "2001:DB8:0:0::/32", "2001:db8::1/64", "10.01.2.3",
    "255.255.255.255/0", "10.1.2.0/255.0.255.0", "192.0.2.0/31", "0.0.0.0/0", "10.1.2.3/",
    "10.1.2.300", "1.2.3.4.5",
]


def expected(cell):
    if cell is None:
        return None
    t = cell.strip()
    if t in ("", "nan"):
        return None
    if t.lower() == "any":
        return "any"
    if t.endswith("/"):
        return None
    try:
        iface = ipaddress.ip_interface(t)
    except ValueError:
        return None
    net = iface.network
    if "/" not in t or net.prefixlen == net.max_prefixlen or iface.ip != net.network_address:
        return str(iface.ip)
    return str(net)


def test_with_address_matches_ipaddress(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CELLS)], "i int, cell string")
    rows = with_address(df, "cell", "a").orderBy("i").collect()
    for r in rows:
        exp = expected(r["cell"])
        assert r["a_value"] == exp, (r["cell"], r["a_value"], exp)
        assert r["a_valid"] == (exp is not None), r["cell"]
        if exp not in (None, "any") and ":" not in exp:
            net = ipaddress.ip_network(exp)
            assert (r["a_lo"], r["a_hi"]) == (int(net.network_address), int(net.broadcast_address))
            assert r["a_kind"] == ("net" if "/" in exp else "host")


def test_v4_bounds_of_members(spark):
    members = ["10.0.0.0/8", "10.1.2.3", "10.1.2.5/24", "10.0.0.0/255.255.0.0", "any", "web", "10.1.2.0/40"]
    df = spark.createDataFrame([(m,) for m in members], "m string")
    got = {r["m"]: (r["b"]["lo"], r["b"]["hi"]) for r in df.select("m", v4_bounds_of_text(F.col("m")).alias("b")).collect()}
    for m in members:
        try:
            net = ipaddress.ip_network(m, strict=False)
            assert got[m] == (int(net.network_address), int(net.broadcast_address)), m
        except ValueError:
            assert got[m] == (None, None), m


def _random_v6(rng):
    """A made-up IPv6 cell: random groups, zero runs, case, leading zeros, tails and lengths."""
    groups = [rng.choice([0, 0, 0, 1, 0xFFFF, rng.randrange(65536)]) for _ in range(8)]
    if rng.random() < 0.15:
        groups[:6] = [0, 0, 0, 0, 0, 0xFFFF]
    text = ":".join(rng.choice(["{:x}", "{:X}", "{:04x}"]).format(g) for g in groups)
    if rng.random() < 0.6:
        text = str(ipaddress.IPv6Address(":".join(f"{g:x}" for g in groups)).exploded)
        text = text if rng.random() < 0.3 else ipaddress.IPv6Address(text).compressed
    if rng.random() < 0.1:
        text = text.replace(":", ":::", 1)
    if rng.random() < 0.1:
        text = text + ":1"
    if rng.random() < 0.4:
        text += "/" + str(rng.choice([0, 16, 32, 48, 64, 96, 112, 127, 128, 129, rng.randrange(129)]))
    return text


def test_ipv6_matches_ipaddress(spark):
    import random

    rng = random.Random(5)
    cells = [_random_v6(rng) for _ in range(400)] + [
        "::", "::1", "1::", "2001:db8::/32", "2001:db8::1/64", "::ffff:10.0.0.1", "::10.0.0.1", "::ffff:0:0/96",
        "fe80::1%eth0", "fe80::%eth0/64", "fe80::1%", "2001:db8::1::2", "12345::1", "1:2:3:4:5:6:7:8:9",
        "1:2:3:4:5:6:7::8", "::ffff:10.0.0.01", "g::1", ":1::", "1::2/", "1::2/64/1", "::ffff:1.2.3.4/120",
    ]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    rows = with_address(df, "cell", "a").orderBy("i").collect()
    for r in rows:
        assert r["a_value"] == expected(r["cell"]), r["cell"]
