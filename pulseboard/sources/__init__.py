"""Table schemas, readers, schema conformance and CSV export."""

from pulseboard.sources.schemas import SCHEMAS, schema_of
from pulseboard.sources.tables import Folders, Tables, read_table

__all__ = ["SCHEMAS", "Folders", "Tables", "read_table", "schema_of"]
