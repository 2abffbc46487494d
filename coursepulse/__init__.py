"""coursepulse: weekly learning-portal activity analytics on Spark.

The library loads the portal's CSV exports, validates and repairs them, and
answers reporting questions about departments, courses, grades, funding and
student activity.  Every public function maps DataFrames to a lazy DataFrame
built from Spark's own operators, so Catalyst plans the work and the cluster
runs it; nothing is collected to the driver.

Layout:

* ``schemas``    -- column names and the raw / clean table schemas
* ``session``    -- session defaults and the shared work folder
* ``functions``  -- column expressions (decimal repair, strict casts, codes)
* ``operators``  -- reusable DataFrame operators (top-k, arg-max, components)
* ``sources``    -- table readers, CSV export parsing, table writers
* ``plans``      -- the reporting, cleaning, loading and modelling queries
* ``streaming``  -- Structured Streaming ingestion and running aggregates
"""

__version__ = "0.1.0"
