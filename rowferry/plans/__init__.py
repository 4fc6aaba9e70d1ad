"""Table-agnostic pipelines that connect sources, operators and sinks."""
