"""tickerpulse: Spark jobs for daily market quotes and social-media posts.

The package turns landed API responses (daily quote snapshots, tweet search
results, forum hot listings) into typed tables, keeps one current version of
every bar, tweet and post, and relates social activity and lexicon sentiment
to market returns.  Everything is expressed with DataFrame, SQL and
Structured Streaming operations so that Spark plans, partitions and recovers
the work.

Layout:

* ``functions`` -- Column builders (parsing, hashtags, fetch stamps, text).
* ``sources``   -- table loading, JSON collection readers and writers.
* ``operators`` -- DataFrame -> DataFrame transforms, grouped by subject.
* ``plans``     -- end-to-end jobs and named queries over a folder of tables.
* ``streaming`` -- landing, incremental refresh, merge and windowed streams.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
