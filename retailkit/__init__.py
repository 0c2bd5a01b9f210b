"""retailkit: cohort lifetime value, campaign history and data quality on Spark.

Sub-packages:

* ``sources``: table scans under declared schemas, partitioned and versioned
  storage, snapshots and appends;
* ``functions``: column expressions (payload JSON, month offsets, money, key
  text);
* ``operators``: DataFrame-to-DataFrame building blocks;
* ``plans``: the composed reports and jobs;
* ``streaming``: Structured Streaming jobs over the event feed.
"""

__version__ = "0.1.0"
