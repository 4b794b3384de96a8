"""Readers: tables of the lake, JSON Lines, landed archives and manifests."""

from geolake.sources.tables import read_table

__all__ = ["read_table"]
