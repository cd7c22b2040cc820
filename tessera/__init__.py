"""tessera: exact spatial and multi-dimensional queries on Spark DataFrames.

Points, boxes, circles and polygons live in ordinary columns.  Every
operator is a DataFrame plan: filters that reach the Parquet scan,
grid-cell equi joins in place of distance or overlap conditions, top-k by
Spark's own ordered limit, and windows for per-key rankings.

Subpackages
-----------
functions   column expressions: distances, containment, ring tests, curves, text parsing
sources     readers that apply validity rules, text ingest, tiled index storage, text export
operators   searches, nearest-neighbour queries, joins, aggregates and layouts
plans       ready-made jobs over a folder of input tables
streaming   Structured Streaming versions of the ingest, clean, geofence and count jobs
"""

__version__ = "0.1.0"
