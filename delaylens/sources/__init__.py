"""Table schemas, readers, validated loaders and CSV exports."""
