"""Structured Streaming versions of the jobs. Each takes streaming DataFrames and returns a ready-to-start writer."""
