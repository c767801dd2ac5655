"""Operators that turn a document table into training data. See this package's README.md."""
