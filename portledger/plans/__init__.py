"""Batch jobs: the four feed loads, the circuit report, and the cycles that orchestrate them."""
