"""Reports and look-ups. Each takes a session and a source of tables and returns a DataFrame.

The ``*_sql`` module beside each one states the same results in plain DuckDB SQL, for the tests.
"""
