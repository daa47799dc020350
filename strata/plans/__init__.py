"""Composed jobs: silver and gold models, loads, the medallion pipeline."""
