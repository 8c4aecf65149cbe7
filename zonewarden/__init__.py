"""Firewall policy analytics and planning on Apache Spark.

Every operation is a DataFrame transformation over exported device state:
request sheets, controller catalogs, nested access rules, hit-count reports,
connection-event reports, saved command output and reverse-DNS answers.
Results are plan and report tables; nothing contacts a device.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
