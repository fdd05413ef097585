"""Rate change log processing: current rates, point-in-time history and late-arriving data."""
