"""Column expressions that use only built-in Spark functions and run inside the JVM.

Arguments are column names or SQL expressions. Longer expressions are written in SQL throughout the library because
every ``Column`` operator is a round trip to the JVM, and a model has hundreds of them.
"""
