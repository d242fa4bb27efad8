"""Batch jobs that publish or store person records."""
