"""Scheduled jobs that read and write files: locate, collect, check, load, build and export."""
