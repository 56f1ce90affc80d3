"""Reading the shop's raw tables and turning them into clean tables."""

from growthlens.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "read_raw"]
