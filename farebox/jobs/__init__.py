"""Restartable jobs that run operators against a store. All of them are safe to rerun."""
