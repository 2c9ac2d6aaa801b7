"""Table schemas, readers and writers."""

from workline.sources.schemas import SCHEMAS, schema_of
from workline.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "schema_of", "Tables", "read_table"]
