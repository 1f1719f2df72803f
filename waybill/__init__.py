"""Supply-chain event analytics on Spark: orders, delays and low-stock alerts, from ingestion to reporting."""

__version__ = "0.1.0"
