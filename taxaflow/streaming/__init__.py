"""Structured Streaming entry points: converting snapshot releases as they land."""

from taxaflow.streaming.releases import convert_new_releases, release_folder

__all__ = ["convert_new_releases", "release_folder"]
