"""Typed readers and writers."""

from riskweave.sources.tables import (
    read_applications,
    read_borrowers,
    read_borrowers_csv,
    read_model_trees,
    table_path,
)

__all__ = [
    "read_applications",
    "read_borrowers",
    "read_borrowers_csv",
    "read_model_trees",
    "table_path",
]
