"""Readers for exported device state, and report and snapshot sinks."""
