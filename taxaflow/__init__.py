"""taxaflow: a Spark library that turns a relational snapshot of a taxonomic name
database into a six-table species checklist (Taxon, Name, Synonym, Distribution,
VernacularName, Reference), plus data-quality and tree reports over the same
snapshot.

Everything is expressed with DataFrame operations and built-in column functions,
so Catalyst plans it and the same job runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
