"""Ready-made queries: each takes a session and a source, wires operators and returns a DataFrame.

A source is anything that `fieldbook.sources.tables.open_tables` accepts. Queries that store
something take an `output` folder, and use a new one in the shared folder if it is not given.

Beside each module, a `_sql` module states the same results in DuckDB's SQL, as directly as
possible and with no regard for cost. The tests compare the two.
"""
