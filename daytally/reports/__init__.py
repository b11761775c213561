"""Diagnostic and monitoring reports for the reconciliation, implemented as DataFrame transformations."""
