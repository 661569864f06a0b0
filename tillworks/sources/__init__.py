"""Read landing zone files, and read and publish versioned datasets."""
