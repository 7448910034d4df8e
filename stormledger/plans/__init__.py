"""Jobs: read tables from a folder, run operators, write and publish."""
