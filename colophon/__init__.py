"""Colophon: load, maintain and analyse a bibliography of any size with Spark."""

from colophon.operators.labels import assign_area, default_venue_areas
from colophon.operators.papers import corpus
from colophon.session import build_session
from colophon.sources.catalog import Catalog
from colophon.sources.scratch import scratch_scope

__all__ = [
    "Catalog",
    "assign_area",
    "build_session",
    "corpus",
    "default_venue_areas",
    "scratch_scope",
]
