"""Logged traffic against rules, compared with a plain search on made-up events and rules."""

import ipaddress
import random
from datetime import datetime

from zonewarden.functions import members

RULES = ("device string, position long, policy_name string, action string, enabled boolean, src_zones array<string>, dst_zones array<string>, "
         "src array<string>, dst array<string>, ports array<string>")
EVENTS = ("event_id long, device string, first_packet timestamp, rule string, initiator_ip string, responder_ip string, dst_port int, protocol string")
ADDRESSES = ["any", "10.0.0.1", "10.0.0.2", "10.0.0.0/30", "10.0.0.0/8", "10.0.0.5/29", "10.0.0.3-10.0.1.4", "www.example.org", "2001:db8::1", "10.0.1.0/24"]
PORTS = ["any", "TCP:80", "UDP:53", "TCP:1-100", "ICMP", "1:8", "tcp:443", "UDP:any"]
HOSTS = ["10.0.0.1", "10.0.0.2", "10.0.0.5", "10.0.1.4", "10.9.9.9", "192.0.2.7", "2001:db8::1"]


def _holds(member, ip):
    if member in ("any", ip):
        return True
    if ":" in ip or ":" in member or member.startswith("www"):
        return False
    n = int(ipaddress.ip_address(ip))
    if "-" in member:
        lo, hi = (int(ipaddress.ip_address(x)) for x in member.split("-"))
        return lo <= n <= hi
    net = ipaddress.ip_network(member, strict=False)
    if str(net.network_address) != member.split("/")[0]:
        return ip == member.split("/")[0]
    return ipaddress.ip_address(ip) in net


def _admits(member, protocol, port):
    if member == "any":
        return True
    if member == "ICMP" or member.startswith("1:"):
        return protocol == "icmp"
    name, bounds = member.split(":")
    lo, _, hi = ("0-65535" if bounds == "any" else bounds).partition("-")
    return name.lower() == protocol and port is not None and int(lo) <= port <= int(hi or lo)


def _made_up(seed, zones=("in", "out", "any")):
    rng = random.Random(seed)
    some = lambda of: sorted(rng.sample(of, rng.choice([0, 1, 1, 1, 2, 3])))
    rules = [(rng.choice(["fw1", "fw2"]), i, rng.choice(["a", "b", "c"]), rng.choice(["ALLOW", "block", "Monitor", "TRUST"]), rng.random() < 0.9,
              some(zones), some(zones), some(ADDRESSES), some(ADDRESSES), some(PORTS)) for i in range(120)]
    events = [(i, rng.choice(["fw1", "fw2", "fw3"]), datetime(2026, 1, 1 + i % 28), rng.choice(["a", "b", "z", None]), rng.choice(HOSTS), rng.choice(HOSTS),
               rng.choice([80, 53, 443, 7, None]), rng.choice(["tcp", "udp", "icmp"])) for i in range(300)]
    return rules, events


def test_addresses_are_looked_up_only_as_their_own_rule_needs(spark):
    # Made-up rules: one of single addresses, one of networks of many sizes, one that lists no address.
    indexed = spark.createDataFrame([("hosts", "ip", 32), ("hosts", "ip", 32), *[("nets", "ip", n) for n in range(8, 25)]], "rule string, scope string, block_len int")
    points = spark.createDataFrame([(rule, "ip", n) for rule in ("hosts", "nets", "open") for n in range(10)], "rule string, scope string, n long")
    counts = {r.rule: r["count"] for r in members._lookups(points, indexed, ["rule"]).groupBy("rule").count().collect()}
    assert counts == {"hosts": 10, "nets": 170}
