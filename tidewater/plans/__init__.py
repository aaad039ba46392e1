"""Ready-made jobs over the project's tables, one module per domain.

Every job is a function ``(spark, tables_folder) -> DataFrame``; most
modules also hold plain-SQL statements (``*_SQL``) of the same results,
used as independent checks.
"""
