"""Data operations, each a function from DataFrame to DataFrame."""
