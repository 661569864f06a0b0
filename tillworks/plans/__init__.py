"""Batch jobs that read one dataset version and publish the next."""
