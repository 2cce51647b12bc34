"""Helpers that control Spark execution: lineage truncation, size estimation and concurrent job submission."""
