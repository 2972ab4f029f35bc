"""I/O for reading inputs, writing exports and managing persisted tables."""
