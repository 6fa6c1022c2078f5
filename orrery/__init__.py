"""orrery: clustering points and partitioning graphs as Spark DataFrame jobs.

Sub-packages:
  functions  -- column expressions (parsing, geometry, text rendering)
  sources    -- table readers, raw line readers, text sinks and round snapshots
  operators  -- nearest-centroid search, k-means steps, label propagation, sketches
  plans      -- the named jobs and reports built from the operators
  streaming  -- Structured Streaming versions of the ingest and clustering jobs
"""

__version__ = "0.1.0"
