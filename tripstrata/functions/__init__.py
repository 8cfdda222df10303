"""Expression helpers that use only Spark built-in functions, so they run in generated code.

Helpers ending in ``_sql`` take and return SQL strings. Catalog views require that form, and it saves hundreds of
Python-to-JVM calls in the wide projections shared by every job.
"""
