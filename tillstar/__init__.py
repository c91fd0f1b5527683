"""A retail sales warehouse on Spark: feed cleaning, star schema loads, validation and reporting."""

from tillstar.session import build_session
from tillstar.sources.tables import feeds_at, feeds_in, read_star
from tillstar.sources.warehouse import Warehouse
from tillstar.star import Star

__all__ = ["Star", "Warehouse", "build_session", "feeds_at", "feeds_in", "read_star"]
