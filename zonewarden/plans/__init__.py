"""Workflows: deploy, checkup, collapse, export, merge and delete plans."""
