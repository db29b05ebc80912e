"""Job entry points. Each reads from input paths, runs an analysis and writes to an output folder."""
