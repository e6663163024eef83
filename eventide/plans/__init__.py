"""Ready-made queries over the five raw logs, each a function of ``(spark, folder)``.

Every module also states, as SQL constants, the results that SQL can express,
so the queries can be checked against an independent engine.
"""
