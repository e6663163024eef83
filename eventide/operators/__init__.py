"""Relational operators, each a ``DataFrame -> DataFrame`` function.

``ingest`` parses raw logs; ``running`` computes skew-safe running aggregates in
arrival order; ``words``, ``sensors``, ``traffic``, ``reconcile``, ``routing``,
``windows``, ``lateness`` and ``sessions`` build the jobs on top; ``sketches``
holds approximate counts; ``extend`` lets user Python run per row, per
partition, per key or per window.
"""
