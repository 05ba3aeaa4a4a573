"""Batch jobs that build and maintain the Bronze, Silver and Gold tables."""
