"""Tables and views under names such as `marts.extreme_days`, for jobs and SQL users alike."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.files import Folder
from skyledger.sources.scratch import new_folder
from skyledger.sources.tables import SnapshotTable

_OWNER_PROPERTY = "skyledger.warehouse"
_ANY_SCRATCH_WAREHOUSE = "scratch"


class NameConflictError(ValueError):
    """A catalog name is already used by another warehouse or by an entry with no recorded owner."""


@dataclass(frozen=True)
class Schemas:
    """The catalog schemas in which a warehouse registers its layers.

    Each layer uses its configured schema, falling back to `target` and then to the layer name.
    """

    target: str | None = None
    staging: str | None = None
    marts: str | None = None

    def of(self, layer: str) -> str:
        """Return the schema name for a layer, such as "marts"."""
        return (
            {"staging": self.staging, "marts": self.marts}.get(layer)
            or self.target
            or layer
        )

    def catalog_name(self, name: str) -> str:
        """Return the quoted catalog name for `layer.table`.

        In a shared schema, tables outside staging and marts get a layer prefix to avoid collisions.
        """
        layer, _, table = name.partition(".")
        schema = self.of(layer)
        table = table if layer in (schema, "staging", "marts") else f"{layer}_{table}"
        return f"{_quote_identifier(schema)}.{_quote_identifier(table)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Stores `layer.name` in `<root>/layer/name` and, given `schemas`, registers it in the catalog.

    The files are the source of truth: a new session with an empty catalog still finds every table.
    Catalog entries are external, so replacing one never deletes data. Each entry records its owning
    warehouse, and no other warehouse modifies it unless the owner is a `scratch` warehouse.
    """

    def __init__(
        self, root: Folder, schemas: Schemas | None = None, is_scratch: bool = False
    ):
        self.root = root
        self.spark = root.spark
        self.schemas = schemas
        self._owner = _ANY_SCRATCH_WAREHOUSE if is_scratch else root.absolute_path()
        # Cache the schemas of written tables to avoid a schema inference job on every read.
        self._written_schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, label: str, schemas: Schemas | None = None):
        """Create a single-use warehouse in the shared scratch folder."""
        return cls(new_folder(spark, label), schemas, is_scratch=True)

    def folder(self, name: str) -> Folder:
        """Return the storage folder of the table or layer `name`."""
        return self.root / name.replace(".", "/")

    def has(self, name: str) -> bool:
        """Return whether the table has a committed snapshot."""
        return SnapshotTable(self.folder(name)).location() is not None

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot."""
        return SnapshotTable(self.folder(name), self._written_schemas.get(name)).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table atomically and return its rows as stored."""
        SnapshotTable(self.folder(name)).replace(df)
        self._written_schemas[name] = df.schema
        return self.publish(name)

    def publish(self, name: str) -> DataFrame:
        """Register a stored table in the catalog and return its rows."""
        stored_df = self.read(name)
        self.register(
            name, SnapshotTable(self.folder(name)).location(), stored_df.schema
        )
        return stored_df

    def publish_layer(self, layer: str) -> None:
        """Register every stored table in a layer. New sessions without a metastore need this."""
        for name in (f"{layer}.{table}" for table in self.folder(layer).names()):
            if self.has(name):
                self.publish(name)

    def register(
        self,
        name: str,
        location: Folder,
        schema: StructType,
        date_partition: str | None = None,
    ) -> None:
        """Register `location` as an external Parquet table, or raise `NameConflictError`.

        Does nothing if the warehouse has no `schemas`.
        """
        if not self.schemas:
            return
        qualified_name = self.catalog_name(name)
        path = _quote_literal(location.absolute_path())
        if owner := self._claim(name):
            can_set_location = owner == self._owner and not date_partition
            if can_set_location and self.spark.table(qualified_name).schema == schema:
                self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {path}")
                return
            self.spark.sql(f"DROP TABLE {qualified_name}")
        partition_clause = (
            f"PARTITIONED BY ({date_partition} date)" if date_partition else ""
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet {partition_clause} "
            f"LOCATION {path} {self._properties()}"
        )
        if date_partition and location.names():
            self.spark.catalog.recoverPartitions(qualified_name)

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return its rows, or raise `NameConflictError`."""
        qualified_name = self.catalog_name(name)
        self._claim(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name} {self._properties()} AS {query}"
        )
        return self.spark.table(qualified_name)

    def catalog_name(self, name: str) -> str:
        """Return the qualified SQL name of the table `name`."""
        if not self.schemas:
            raise ValueError(
                "this warehouse was given no schemas, so it has no catalog names"
            )
        return self.schemas.catalog_name(name)

    def _properties(self) -> str:
        return f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_quote_literal(self._owner)})"

    def _claim(self, name: str) -> str | None:
        """Ensure that `name` can be registered, and return the existing entry's owner, if any."""
        qualified_name = self.catalog_name(name)
        if not self.spark.catalog.tableExists(qualified_name):
            schema = self.schemas.of(name.partition(".")[0])
            # Dropping a schema deletes its folder, so keep that folder separate from table data.
            path = _quote_literal((self.root / "_schemas" / schema).absolute_path())
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION {path}"
            )
            return None
        owner = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
        ).get(_OWNER_PROPERTY)
        if owner not in (self._owner, _ANY_SCRATCH_WAREHOUSE):
            raise NameConflictError(
                f"{qualified_name} belongs to {owner or 'someone else'}; choose other schemas"
            )
        return owner
