"""quillspark: Spark jobs that turn a publisher's raw catalog, promotion, campaign and
retailer-traffic feeds into clean, typed tables.

Subpackages:

* ``functions``  Column -> Column cleaners (numbers, dates, text, flags, CSV cells, links).
* ``sources``    readers for landed inputs (report records, CSV, JSON lines, workbooks, JDBC).
* ``operators``  reusable DataFrame -> DataFrame steps (dedup, explode, joins, calendar, graphs,
                 near-duplicate search).
* ``sinks``      publishing steps (CSV, dated partitions, append, reload, staged swap).
* ``plans``      the end-to-end jobs and reports, each a function ``(spark, data_dir) -> DataFrame``.
* ``streaming``  incremental ingestion of landed files and deliveries with restartable progress.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions shipped to executors (the slug folding UDF, workbook decoding) are
# serialized with their code, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
