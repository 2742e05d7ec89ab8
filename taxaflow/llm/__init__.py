"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; `taxaflow.llm.jobs`
applies them to the `documents`, `benchmark`, `labels` and `pages` tables of a
snapshot folder.
"""
