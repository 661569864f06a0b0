"""Tests for the operators that preprocess text for LLM training."""
