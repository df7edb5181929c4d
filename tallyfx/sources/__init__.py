"""Source readers, declared schemas and the table store."""

from tallyfx.sources.schemas import SOURCE_SCHEMAS
from tallyfx.sources.store import TableStore, checkpoint_root, warehouse_root
from tallyfx.sources.tables import read_source, source_path

__all__ = [
    "SOURCE_SCHEMAS",
    "TableStore",
    "checkpoint_root",
    "read_source",
    "source_path",
    "warehouse_root",
]
