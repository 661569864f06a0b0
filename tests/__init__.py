"""Library tests. Landing datasets are read from the directory specified by TEST_DATA_DIR."""
