"""DataFrame -> DataFrame operators: payloads, ingestion, metrics, marts, loads and checks."""
