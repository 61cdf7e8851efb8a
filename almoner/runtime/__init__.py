"""Utilities for the Spark session and the cluster's shared storage."""
