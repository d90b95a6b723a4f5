"""DataFrame-to-DataFrame operators: the engine's building blocks."""
