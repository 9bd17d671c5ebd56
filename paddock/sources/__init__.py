"""Sources and sinks: declared datasets, landing files, archives and layer tables."""
