"""Sources and sinks: typed tables, NDJSON exports, manifests, Bundles."""
