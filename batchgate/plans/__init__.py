"""Runnable jobs over a folder of tables, and the ingest that publishes batches."""
