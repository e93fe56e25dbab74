"""Structured Streaming jobs that update a store from requests and the gate feed."""
