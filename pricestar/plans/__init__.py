"""Whole jobs: compose the operators and write the warehouse."""
