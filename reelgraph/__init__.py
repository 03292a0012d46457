"""reelgraph: movie-rating and follower-graph analytics on Spark DataFrames.

The package is organised by role:

* ``sources``   -- reading the rating, title, feed, graph, staff and point tables
                   (Parquet or raw delimited text) and writing report lines;
* ``functions`` -- column expressions shared by the queries (year parsing,
                   title forms, rounding, feed-line validation, formatting);
* ``operators`` -- reusable DataFrame operators (size-checked joins, top-k,
                   global positions, graph iterations, clustering);
* ``plans``     -- the queries themselves, each a function ``(spark, sf_dir)``
                   returning a DataFrame, plus the DataFrame-level cores they wrap;
* ``streaming`` -- Structured Streaming jobs over the same tables.
"""

__version__ = "0.1.0"
