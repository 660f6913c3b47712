"""Data sources and sinks: JSON topics, append-only datasets, updatable tables and log archives."""
