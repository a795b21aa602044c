"""Runnable jobs: each reads a folder of the service's tables and returns a result."""
