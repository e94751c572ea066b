"""Declarative Parquet tables whose writes are committed only once complete and validated."""

from airstrata.warehouse.store import (
    LAYERS,
    ConstraintViolation,
    Load,
    TableNotFound,
    Warehouse,
)
from airstrata.warehouse.table import LOAD_TIME, Table

__all__ = [
    "LAYERS",
    "LOAD_TIME",
    "ConstraintViolation",
    "Load",
    "Table",
    "TableNotFound",
    "Warehouse",
]
