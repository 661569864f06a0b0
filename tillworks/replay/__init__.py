"""Replay a queue of mixed write requests with the same result as sequential execution."""
