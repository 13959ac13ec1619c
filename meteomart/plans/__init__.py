"""Ready-made queries over a folder of input tables. Each takes a session and that folder.

Queries that store something on the way do so in a scratch folder, and return what they read back. Beside each
query lies a ``.sql`` file of the same name that states its result in DuckDB's SQL; the tests compare the two.
SQL cannot state the size of stored files, so the two queries that report it have statements of their counts instead.
"""
