"""Cleans, merges and reconciles a carrier's network inventory feeds on Apache Spark."""
