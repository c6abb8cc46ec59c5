"""Retail data loading, cleaning and analytics on Apache Spark."""

from tillwise.session import build_session
from tillwise.shop import Shop
from tillwise.sources.store import TableStore

__all__ = ["Shop", "TableStore", "build_session"]
