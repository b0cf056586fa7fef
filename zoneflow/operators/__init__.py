"""DataFrame operators, grouped by the part of the system they serve."""
