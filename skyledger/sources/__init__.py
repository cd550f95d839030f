"""Input schemas, table reads and stream reads, and published tables."""

from skyledger.sources.schemas import SCHEMAS
from skyledger.sources.tables import (
    output_root,
    publish_table,
    read_stream,
    read_table,
    register_table,
    source_tag,
    state_root,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "output_root",
    "publish_table",
    "read_stream",
    "read_table",
    "register_table",
    "source_tag",
    "state_root",
    "table_path",
]
