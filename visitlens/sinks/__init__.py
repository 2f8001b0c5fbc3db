"""Partitioned table writes that replace only the partitions they carry."""

from visitlens.sinks.tables import (
    SchemaMismatchError,
    remove_own_folder,
    table_exists,
    write_partitions,
    write_partitions_staged,
)

__all__ = ["SchemaMismatchError", "remove_own_folder", "table_exists", "write_partitions", "write_partitions_staged"]
