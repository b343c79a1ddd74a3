"""Condominium accounting on PySpark: ingestion, billing, reporting, audits and streaming."""

from prorrata.session import build_session
from prorrata.sources.books import Books, Warehouse
from prorrata.sources.store import Store

__all__ = ["Books", "Store", "Warehouse", "build_session"]
