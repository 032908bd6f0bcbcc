"""Writers: tab-separated reports and keyed tables."""
from amity.sinks.tables import UpsertLog, write_keyed_table

__all__ = [ "UpsertLog", "write_keyed_table"]
