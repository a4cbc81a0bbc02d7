"""Two snapshots of one database held as named tables in a catalog.

The new side of ``core.accounts`` is the table ``core.accounts`` and its old
side ``core_fdw.accounts``: the same name in a schema with a suffix. The
database's own catalog (publications, columns, indexes) is read from a folder,
as for an export. The tables are only read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapfeed.sources.export import OLD, SnapshotExport


def quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


@dataclass
class CatalogTables(SnapshotExport):
    old_suffix: str = "_fdw"

    def table_name(self, schema_name: str, table_name: str, side: str) -> str:
        return quoted(schema_name + (self.old_suffix if side == OLD else ""), table_name)

    def has_side(self, schema_name: str, table_name: str, side: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(schema_name, table_name, side))

    def side(self, schema_name: str, table_name: str, side: str) -> DataFrame:
        return self.spark.table(self.table_name(schema_name, table_name, side))
