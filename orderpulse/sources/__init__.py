"""Table and stream sources, and the keyed snapshot sink."""
