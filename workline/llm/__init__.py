"""Operators that turn a crawl or document collection into training data for language models."""
