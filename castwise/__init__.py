"""castwise: set-at-a-time analytics and command processing for a live-video platform on Spark.

The platform's data is a dozen tables (accounts, broadcasts, categories, tags, follows,
subscriptions, friend requests, chat) plus an append-only log of user commands. castwise
answers audience and discovery questions for every user at once, applies the platform's
chat, friend-request and end-of-broadcast rules to whole batches or streams of commands,
keeps the viewer and follower counters in step, and validates keys and cascades deletes,
all with DataFrame operations that Catalyst plans and Spark distributes.

Layout:

- ``schema``: the tables' declared columns, types, defaults and constraints, as data.
- ``sources``: reading tables with their declared schema; writing immutable snapshots.
- ``functions``: column helpers and skew-safe building blocks (carry-forward, dense ids).
- ``operators``: the queries, checks and command jobs, each DataFrame in, DataFrame out.
- ``plans``: end-to-end jobs of ``(spark, path)`` that read a table folder, run an
  operator and write what the job must persist.
- ``streaming``: Structured Streaming versions of the command jobs.
"""

__all__ = ["schema", "session"]
