"""chatguard: chat-moderation analytics on Spark.

Messages arrive as CSV files dropped into a watched folder and as frames of a
live JSON feed.  The library cleans their text, has a hate-speech model label
them across the cluster, stores the labelled messages and keeps running
per-user and per-word totals from which a dashboard snapshot is built.  It
also cuts a labelled corpus into id-ordered chunks that replay through the
same job.

Everything is a ``DataFrame -> DataFrame`` function shared by batch and
Structured Streaming code; see the subpackages:

- ``chatguard.functions``  column expressions (cleaning, tokens, time text)
- ``chatguard.sources``    tables, CSV message files, the JSON feed, sinks
- ``chatguard.operators``  labelling, scoring, statistics, chunking, sketches
- ``chatguard.plans``      whole reports over the message tables
- ``chatguard.streaming``  the streaming moderation job and running state
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
