"""Batch jobs for publishing sales and for loading and maintaining the star schema."""
