"""Batch processing of listing, detail and similar-course request logs."""
