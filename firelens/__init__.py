"""firelens: monthly wildfire-risk analytics on Spark.

The package turns tables of satellite fire detections, vegetation composites,
daily weather and static terrain into a monthly per-pixel sample table, trains
and evaluates random forests on it, and scores what-if weather scenarios into
risk maps. Every step is a DataFrame transformation (or an MLlib estimator), so
the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  -- column expressions (fire flag, month labels, seeded hashes).
* ``sources``    -- declared-schema readers and writers (layers, CSV parts,
  sampling responses, the extraction ledger).
* ``operators``  -- DataFrame-to-DataFrame building blocks (composites, slope,
  alignment, sampling, cleaning, metrics, connected components, risk grids).
* ``plans``      -- end-to-end jobs that read a folder of tables and return a
  result DataFrame, one per named query.
* ``streaming``  -- the Structured Streaming detection feed.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Task functions travel inside the job, so that workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
