"""Source schemas, table loading, extract envelopes and dataset sinks."""

from arrearlytics.sources.tables import SCHEMAS, load_source, load_sources

__all__ = ["SCHEMAS", "load_source", "load_sources"]
