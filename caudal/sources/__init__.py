"""Bronze schemas and readers, file ingest and the table store."""

from caudal.sources.bronze import BANKS, BBVA, ITAU, SCOTIA, Bronze, BankSpec, read_bronze, read_table
from caudal.sources.store import TableStore

__all__ = ["BANKS", "BBVA", "ITAU", "SCOTIA", "Bronze", "BankSpec", "TableStore", "read_bronze", "read_table"]
