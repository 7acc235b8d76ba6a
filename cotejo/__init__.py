"""Reconcile published JSON documents with the gold and silver tables they were built from."""

from cotejo.layout import GoldTable, Layout, SilverTable
from cotejo.sources.lakehouse import Lakehouse

__all__ = ["GoldTable", "Lakehouse", "Layout", "SilverTable"]
