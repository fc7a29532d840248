"""Operators that turn raw documents and crawls into training data for language models."""
