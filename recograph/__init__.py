"""recograph: recommendation-network analytics on Spark DataFrames.

A catalogue of items whose records carry "fans also liked" lists is read,
validated and enriched, turned into a directed graph held as two DataFrames
(vertices and edges), scored with PageRank and ranked.  Structure analytics
(degrees, hubs, connected components, triangles, cores), change-feed merging,
streaming upserts and approximate summaries work on the same tables.

Every operator is a function from DataFrames to DataFrames; the caller owns
the SparkSession and runs the action.
"""

__version__ = "0.1.0"
