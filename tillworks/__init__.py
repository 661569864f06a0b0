"""Tillworks: batch and streaming jobs over the tables of an online shop, built on PySpark."""

from tillworks.session import build_session
from tillworks.sources.dataset import Dataset, open_dataset, publish

__all__ = ["Dataset", "build_session", "open_dataset", "publish"]
