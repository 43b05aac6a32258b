"""Structured Streaming jobs over landing folders.

Files land in ``<root>/<feed>/YYYY/MM/DD/``, sometimes days or weeks after
their folder date.  Each job reads the feed as a file stream, so every file
is processed exactly once across restarts (the checkpoint records the files
seen), late files included.  By default a job runs with an ``availableNow``
trigger: each run processes whatever has landed since the last one and
stops, which is how a daily scheduler would drive it.  Passing a trigger such
as ``{"processingTime": "5 minutes"}`` keeps the same job running and returns
its query.
"""
