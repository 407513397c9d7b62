"""The laboratory's data models and the reports built on them.

In each subpackage, the modules define DataFrame transformations, and ``queries`` runs them against a
data directory: either an export or a warehouse root.
"""
