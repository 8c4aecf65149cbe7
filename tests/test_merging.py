"""Merging of objects that hold one value under several names, on made-up catalogs."""

from zonewarden.operators.merging import plan_object_merge

MEMBERS = "array<struct<name string, id string, type string>>"
BLOCK = f"struct<objects {MEMBERS}>"


def test_duplicates_are_replaced_by_the_highest_position(spark):
    addresses = [("a1", "fw", 1, "web", "10.1.2.3"), ("a2", "fw", 5, "web-new", " 10.1.2.3/32"), ("a3", "fw", 5, "web-too", "10.1.2.3"), ("a4", "other", 9, "web", "10.1.2.3"),
                 ("a5", "fw", 2, "site", "WWW.example.org "), ("a6", "fw", 1, "site-old", "www.example.org"), ("a7", "fw", 3, "net", "10.1.2.0/24")]
    ports = [("p1", "fw", 1, "http", "tcp", "80"), ("p2", "fw", 2, "web-port", "6", " 80"), ("p3", "fw", 3, "udp80", "17", "80"),
             ("p4", "fw", 4, "ping", "ICMP", None), ("p5", "fw", 5, "ping-too", "ICMP", None)]
    use = lambda *ids: {"objects": [{"name": i, "id": i, "type": "Host"} for i in ids]}
    rules = [("r1", "one", use("a1", "a1"), use("a1", "a7"), None), ("r2", "two", None, use("a3"), use("p1")), ("r3", "three", use("a2"), None, None)]
    groups = [("g1", "webs", use("a1", "a3", "a4")["objects"]), ("g2", "none", None)]
    frame = spark.createDataFrame
    found = plan_object_merge(
        frame(addresses, "object_id string, device string, position long, name string, value string"),
        frame(ports, "object_id string, device string, position long, name string, protocol string, port string"),
        frame(groups, f"object_id string, name string, objects {MEMBERS}"),
        frame(rules, f"rule_id string, name string, sourceNetworks {BLOCK}, destinationNetworks {BLOCK}, destinationPorts {BLOCK}"))
    assert {(r.object_id, r.kind, r.kept_id, r.kept_name, r.n_rules, r.n_groups) for r in found["plan"].collect()} == {
        ("a1", "address", "a2", "web-new", 1, 1), ("a3", "address", "a2", "web-new", 1, 1), ("a6", "address", "a5", "site", 0, 0),
        ("p1", "port", "p2", "web-port", 1, 0)}
    assert {(r.holder_id, r.block, r.object_id, r.kept_id) for r in found["rewrites"].collect()} == {
        ("r1", "sourceNetworks", "a1", "a2"), ("r1", "destinationNetworks", "a1", "a2"), ("r2", "destinationNetworks", "a3", "a2"),
        ("r2", "destinationPorts", "p1", "p2"), ("g1", "objects", "a1", "a2"), ("g1", "objects", "a3", "a2")}
