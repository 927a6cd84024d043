"""Reading the sales and school tables."""

from tally.sources.tables import (
    SALES_TABLES, SCHOOL_TABLES, TableSet, catalog_tables, open_tables,
)
from tally.sources.schemas import ORDER_LINE_SCHEMA, ENROLMENT_SCHEMA, check_schema, read_declared

__all__ = [
    "SALES_TABLES", "SCHOOL_TABLES", "TableSet", "catalog_tables", "open_tables",
    "ORDER_LINE_SCHEMA", "ENROLMENT_SCHEMA", "check_schema", "read_declared",
]
