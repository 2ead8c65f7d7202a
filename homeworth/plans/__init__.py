"""Job entry points. Each takes input tables and an output directory, and writes its results and a report."""
