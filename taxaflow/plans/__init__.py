"""Composed jobs: the six checklist table builders, the conversion job and the
data-quality, count and tree reports over a snapshot."""
