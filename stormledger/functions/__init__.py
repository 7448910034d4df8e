"""Column-level building blocks, all native Spark expressions except NFC."""
