"""Export the marts to a relational database for downstream tools."""

from skyledger.plans.marts import read_marts
from skyledger.sources.database import Database
from skyledger.sources.warehouse import Warehouse


def export_marts(
    warehouse: Warehouse, database: Database, schema: str = "marts"
) -> None:
    """Overwrite each mart's table in an existing schema. Write nothing if any mart is missing."""
    for name, mart_df in read_marts(warehouse).items():
        database.overwrite(mart_df, f"{schema}.{name}")
