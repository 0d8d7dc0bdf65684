"""Column expressions that use only built-in Spark functions and are independent of the session time zone.

Building an expression takes many JVM calls, so modules cache large static expressions.
"""
