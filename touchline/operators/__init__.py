"""DataFrame -> DataFrame operators over positions, flags and possession records."""
