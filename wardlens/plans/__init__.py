"""Spark jobs. Each reads its inputs, runs operators, writes its outputs and returns a DataFrame.

A job takes the session and a `source`, which is a directory of tables or a mapping from table name
to path. A job that writes also takes an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`.

Each `*_sql` module is a DuckDB SQL reference implementation of the corresponding jobs. The tests
compare the two, and the SQL doubles as a compact specification of each result.
"""
