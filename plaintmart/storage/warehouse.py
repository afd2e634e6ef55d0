"""A deployment's storage location and its catalog namespaces."""

from __future__ import annotations

import hashlib
import re
import threading
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from plaintmart.session import get_shared_folder
from plaintmart.storage.folder import Folder

# On complaint text, zstd produces much smaller files than the default codec and is no slower.
COMPRESSION = "zstd"


class Warehouse:
    """Parquet tables under ``location/namespace/table``, registered in the catalog as ``name_namespace.table``.

    The files are the source of truth. Tables missing from the catalog are registered again, so jobs can
    restart without a persistent metastore. Only one job at a time may write to a table.

    A new warehouse requires an empty location, so that it never overwrites unrelated files.
    If ``location`` is omitted, one is created in the cluster's shared directory, for one-off runs.
    The ``name`` is fixed at creation and is derived from the location by default.
    """

    def __init__(
        self, spark: SparkSession, location: str | None = None, name: str | None = None
    ):
        if name is not None and not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"A warehouse name holds lower-case letters, digits and underscores, not {name!r}."
            )
        self.spark = spark
        self.folder = Folder(
            spark,
            location or f"{get_shared_folder(spark)}/warehouse-{uuid.uuid4().hex}",
        )
        self.name: str = self.folder.remember("warehouse", lambda: self._claim(name))
        if name not in (None, self.name):
            raise ValueError(
                f"The warehouse at {location} is called {self.name}, not {name}."
            )
        self._declared: set[str] = set()
        self._declaring = threading.Lock()

    def path(self, *parts: str) -> str:
        """Return the full path of ``parts`` under the warehouse root."""
        return "/".join([self.folder.location, *parts])

    def namespace(self, namespace: str) -> str:
        """Create the namespace if it doesn't exist and return its name in the catalog."""
        database = f"{self.name}_{namespace}"
        path = self.path(namespace)
        with self._declaring:
            if namespace not in self._declared:
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :path",
                    {"path": path},
                )
                if (
                    unquote(self.spark.catalog.getDatabase(database).locationUri)
                    != path
                ):
                    raise ValueError(
                        f"The catalog has {database} at another location. Choose another warehouse name."
                    )
                self._declared.add(namespace)
        return database

    def save(
        self, namespace: str, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a derived table with ``df`` and return the saved table."""
        name = f"{self.namespace(namespace)}.{table}"
        path = self.path(namespace, table)
        writer = df.write.options(
            path=path, compression=COMPRESSION, partitionOverwriteMode="static"
        )
        writer.saveAsTable(
            name, format="parquet", mode="overwrite", partitionBy=partition_by
        )
        return self.spark.table(name)

    def load(self, namespace: str, table: str, schema: str | None = None) -> DataFrame:
        """Read a table written by ``save`` in any session. Pass ``schema`` if it is partitioned, as it may have no files."""
        return self.spark.read.load(self.path(namespace, table), "parquet", schema)

    def refresh(self, namespace: str, table: str) -> None:
        """Refresh the table, if it is registered in the catalog, so that newly added files are visible."""
        name = f"{self.namespace(namespace)}.{table}"
        if self.spark.catalog.tableExists(name):
            self.spark.catalog.refreshTable(name)

    def publish_view(self, namespace: str, view: str, query: str) -> str:
        """Create or replace a view and return its name in the catalog."""
        name = f"{self.namespace(namespace)}.{view}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return name

    def _claim(self, name: str | None) -> str:
        if not self.folder.is_empty() and not self.folder.exists("_notes"):
            raise ValueError(
                f"{self.folder.location} holds other files. A warehouse needs a location of its own."
            )
        return (
            name
            or "complaints_"
            + hashlib.sha256(self.folder.location.encode()).hexdigest()[:12]
        )
