"""Multi-step jobs composed from sources, operators and sinks."""
