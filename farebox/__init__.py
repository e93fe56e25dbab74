"""Spark jobs for the back office of a public transport network."""

from farebox.session import build_session
from farebox.sources.exports import Exports
from farebox.sources.store import Store
from farebox.tables import Change, Tables

__all__ = ["Change", "Exports", "Store", "Tables", "build_session"]
