"""A folder export of two snapshots of one database, plus its catalog.

Layout: ``<root>/<table>_old.parquet`` and ``<root>/<table>_new.parquet`` for
each exported table (the file base is the catalog table name, without its
schema), ``<root>/meta_publications.parquet``, ``meta_columns.parquet`` and
``meta_indexes.parquet`` for the catalog of the new snapshot, and
``<root>/feed_raw.parquet`` for change events read from the message bus
(``feed_tables.parquet`` for those of tables other than accounts).
Another layout can be used by passing ``table_path``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from snapfeed.session import LAST_NAME_COUNTS

OLD, NEW = "old", "new"


def default_table_path(root: str, schema_name: str, table_name: str, side: str) -> str:
    return f"{root}/{table_name}_{side}.parquet"


@dataclass
class SnapshotExport:
    spark: SparkSession
    root: str
    table_path: Callable[[str, str, str, str], str] = default_table_path

    def __post_init__(self) -> None:
        self.spark.conf.set(*LAST_NAME_COUNTS)  # for its JSON columns

    # -- files -----------------------------------------------------------
    def path(self, schema_name: str, table_name: str, side: str) -> str:
        return self.table_path(self.root.rstrip("/"), schema_name, table_name, side)

    def exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return bool(fs.exists(p))

    def has_side(self, schema_name: str, table_name: str, side: str) -> bool:
        return self.exists(self.path(schema_name, table_name, side))

    def side(self, schema_name: str, table_name: str, side: str) -> DataFrame:
        return self.spark.read.parquet(self.path(schema_name, table_name, side))

    def old(self, schema_name: str, table_name: str) -> DataFrame:
        return self.side(schema_name, table_name, OLD)

    def new(self, schema_name: str, table_name: str) -> DataFrame:
        return self.side(schema_name, table_name, NEW)

    # -- catalog ---------------------------------------------------------
    def _meta(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def publications(self) -> DataFrame:
        return self._meta("meta_publications").dropDuplicates()

    def columns(self) -> DataFrame:
        # Rows equal in (schema, table, column) are copies of one column.
        return self._meta("meta_columns").dropDuplicates(
            ["schema_name", "table_name", "column_name"])

    def indexes(self) -> DataFrame:
        # Rows equal in index_id are copies of one index.
        return self._meta("meta_indexes").dropDuplicates(["index_id"])

    def catalog_signature(self) -> tuple:
        """Modification stamps of the catalog files; changes whenever the catalog does."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        out = [self.root.rstrip("/")]
        for name in ("meta_publications", "meta_columns", "meta_indexes"):
            p = jvm.org.apache.hadoop.fs.Path(f"{self.root.rstrip('/')}/{name}.parquet")
            fs = p.getFileSystem(conf)
            if not fs.exists(p):
                out.append((name, None))
                continue
            st = fs.getFileStatus(p)
            out.append((name, st.getModificationTime(), st.getLen()))
        return tuple(out)

    def tables(self) -> DataFrame:
        """Every table the catalog describes (it has at least one column)."""
        return self.columns().select("schema_name", "table_name").distinct()

    # -- live feed -------------------------------------------------------
    def feed_path(self, name: str = "feed_raw") -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def feed(self) -> DataFrame:
        return self.spark.read.parquet(self.feed_path())

    def feed_stream(self, max_files_per_trigger: int | None = None, name: str = "feed_raw") -> DataFrame:
        """The feed as a file stream; new files matching the feed name are picked up."""
        path = self.feed_path(name)
        schema = self.spark.read.parquet(path).schema
        head, _, tail = path.rpartition("/")
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A file stream watches a folder; a one-character class turns the
        # single export file into a pattern over its folder.
        return reader.parquet(f"{head}/[{tail[0]}]{tail[1:]}")
