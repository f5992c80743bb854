"""Feed readers: the raw marketplace tables and their file-born equivalents."""

from souk.sources.feeds import (
    CITY_COLUMNS,
    CUSTOMER_TEXT_COLUMNS,
    ORDER_TEXT_COLUMNS,
    PRODUCT_FIELDS,
    MissingColumnsError,
    catalog_entries,
    catalog_quarantine,
    read_table,
    require_columns,
    scan_cities,
    scan_customers_feed,
    scan_orders_feed,
)

__all__ = [
    "CITY_COLUMNS", "CUSTOMER_TEXT_COLUMNS", "ORDER_TEXT_COLUMNS", "PRODUCT_FIELDS",
    "MissingColumnsError", "catalog_entries", "catalog_quarantine", "read_table",
    "require_columns",
]
