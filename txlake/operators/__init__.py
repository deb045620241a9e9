"""DataFrame-to-DataFrame operators, independent of data sources and sinks."""
