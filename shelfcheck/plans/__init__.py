"""Batch jobs that read a source, apply operators and update tables or report pages."""
