"""eventide: event-log analytics on Spark DataFrames and Structured Streaming.

The package turns raw text logs (words, sensor readings, user behaviour, order
events and payment receipts) into typed tables and computes word counts, keyed
running aggregates, page views and unique visitors, payment reconciliation,
clock-time and event-time windows, watermarks, late-data handling and range
routing.  Every operator is a plain ``DataFrame -> DataFrame`` function so it
composes with ``df.transform`` and lets Catalyst plan the work.

Sub-packages:

* ``sources``    -- reading tables, text folders and landing folders.
* ``functions``  -- column-level helpers: line parsing, tokenising, time labels.
* ``operators``  -- relational operators built from the helpers.
* ``plans``      -- ready-made queries over the five raw logs.
* ``streaming``  -- Structured Streaming jobs, sinks and stateful processors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
