"""Request rows from saved event reports; the report texts are made up for the tests."""

from __future__ import annotations
from zonewarden.sources.event_files import file_rows, requests_from_reports

TITLES = "Protocol,Access Control Rule,Initiator IP,Responder IP,Application Protocol,Destination Port / ICMP Code"
HTML = ("<TABLE><tr>" + "".join(f"<TH>{t}</TH>" for t in TITLES.split(","))
        + "</tr><TR><td> tcp</td><td>Egress</td><td>10.0.0.1</td><td>10.0.0.2</td><td>R&amp;D &#233;</td><td>443 (https) / tcp</td></TR>"
        + "</TABLE><table><tr><td>other</td></tr></table>")
CSV = TITLES + '\r\nudp,Other,10.0.0.3,10.0.0.4,,53 / udp\r\nudp,Egress,10.0.0.3,10.0.0.4,"a, ""b""\nc",53 / udp\r\n'


def test_html_and_csv_reports(spark):
    reports = spark.createDataFrame(
        [(1, "fw", "a.html", HTML), (2, "fw", "b.csv", CSV), (3, "fw", "c.csv", "Protocol\ntcp\n"), (4, "fw", "d.html", "<p>"),
         (5, "fw", "e.csv", TITLES.replace("Initiator IP", "Client") + "\ntcp,Egress,10.0.0.9,10.0.0.8,,8\n")],
        "report_id long, device string, file_name string, body string")
    rows, unusable = requests_from_reports(reports, "Egress", "note")
    found = [tuple(r) for r in rows.orderBy("report_id").collect()]
    assert found == [
        (1, 1, "fw", "10.0.0.1", "10.0.0.2", "R&D é", None, "443", "TCP", "note"),
        (2, 2, "fw", "10.0.0.3", "10.0.0.4", 'a, "b"\nc', None, "53", "UDP", "note")]
    reasons = {r.report_id: r.reason for r in unusable.collect()}
    assert set(reasons) == {3, 4, 5} and reasons[4] == "no table" and reasons[5] == "lacks Initiator IP"
    renamed, _ = requests_from_reports(reports, "Egress", "note", {"source": "Client"})
    assert [r.source for r in renamed.collect()] == ["10.0.0.9"]


def test_empty_files():
    assert file_rows("a.html", None) == [] and file_rows("a.csv", "") == []
