"""Warehouse tables, their physical layouts and crash-safe write operations."""

from tillhouse.warehouse.layout import Layout, Policy, bucket_count_for
from tillhouse.warehouse.tables import Warehouse

__all__ = ["Layout", "Policy", "Warehouse", "bucket_count_for"]
