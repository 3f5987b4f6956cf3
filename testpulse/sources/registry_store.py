"""The registry: tests registered per suite, where a suite's rows are always replaced in one step.

See :class:`testpulse.sources.folders.VersionedTable` for how stops and concurrent writers are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from testpulse.sources.schemas import REGISTRY
