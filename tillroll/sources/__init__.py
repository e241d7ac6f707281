"""Table schemas, the store loader, curated writes and result sinks."""
