"""Reconciliation logic as DataFrame transformations over a `Feed`. This package performs no file I/O."""
