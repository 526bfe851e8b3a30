"""Prepare text corpora for language-model training.

This package uses the library's shared helpers, but no other package imports it.
`jobs` applies each operator to a folder of corpus tables.
"""
