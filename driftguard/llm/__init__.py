"""Operators that turn a crawl or document collection into language-model training data."""
