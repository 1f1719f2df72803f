"""Reports on orders, suppliers, inventory and data quality, built from cleaned events or fact tables."""
