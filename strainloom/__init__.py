"""Spark jobs that curate a catalogue of mouse strains and publish it to a registry."""

from strainloom.session import build_session
from strainloom.sources.catalog import Catalog, open_catalog

__all__ = ["Catalog", "build_session", "open_catalog"]
__version__ = "0.1.0"
