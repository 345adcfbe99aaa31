"""Dataset-specific jobs: ``property`` for sales records, ``orders`` for a pizza chain's POS data.

In each package, the topic modules define DataFrame transformations, ``queries`` and ``steps`` bind
them to a data directory, and the ``*_sql`` modules provide the equivalent DuckDB SQL.
"""
