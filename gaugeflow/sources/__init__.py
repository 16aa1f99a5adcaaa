"""I/O for the gauge service, landed files and stored tables."""
