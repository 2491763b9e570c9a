"""Analyse the relationship between gridded groundwater classes and county outcomes with Spark.

The pipeline extracts georeferenced cells from classified rasters, assigns them to counties,
aggregates them into county class profiles, and joins the profiles with mortality tables to compute
population-weighted statistics.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value so they are shipped with each task. Executors need numpy,
# pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
