"""Incremental, restartable ingestion of landed files and deliveries."""
