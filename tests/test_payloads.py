"""JSON rule documents: references resolved, wildcard blocks omitted."""

from __future__ import annotations

import json

from zonewarden.plans import workflows as wf


def test_render_payloads(spark):
    # Made-up references, zone list and planned rules.
    known = spark.createDataFrame([
        ("fw1", "address", "h1", "a1", "Host"), ("fw1", "address", "10.2.0.0_16", None, "Network"), ("fw1", "port", "https", "p1", "ProtocolPortObject"),
        ("fw2", "address", "h1", "other", "Host")], "device string, kind string, name string, object_id string, type string")
    zones = spark.createDataFrame([("z1", "inside", "ROUTED"), ("z2", "dmz", "ROUTED")],
                                  "zone_id string, name string, type string")
    rules = spark.createDataFrame([
        ("fw1", "AUTO_1", "allow", "web", ["inside"], ["dmz"], ["h1", "10.2.0.0_16"], ["any"], ["https"]),
    ], "device string, name string, action string, comment string, src_zones array<string>, "
       "dst_zones array<string>, source_names array<string>, destination_names array<string>, port_names array<string>")
    out = wf.render_payloads(rules, known, zones).collect()
    assert len(out) == 1
    doc = json.loads(out[0]["payload"])
    assert doc["name"] == "AUTO_1" and doc["action"] == "ALLOW" and doc["logEnd"] == "true"
    assert "logBegin" not in doc and "destinationNetworks" not in doc
    assert doc["sourceZones"]["objects"] == [{"name": "inside", "id": "z1", "type": "SecurityZone"}]
    src = sorted(doc["sourceNetworks"]["objects"], key=lambda o: o["name"])
    assert src == [{"name": "10.2.0.0_16", "type": "Network"}, {"name": "h1", "id": "a1", "type": "Host"}]
    assert doc["destinationPorts"]["objects"] == [{"name": "https", "id": "p1", "type": "ProtocolPortObject"}]
    assert doc["newComments"] == "web"
