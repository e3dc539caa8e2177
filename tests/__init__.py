"""Library test suite. `TEST_DATA_DIR` points to the directory containing the sample tables."""
