"""Column-level helpers: names, cleaning, clock times and durations."""
