"""Relational operators over requests, routes, catalogs and rules."""
