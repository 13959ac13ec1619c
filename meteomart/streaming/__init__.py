"""Restartable streaming queries over the collector's attempt log."""
