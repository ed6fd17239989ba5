"""Entry points that build from a directory of Parquet extracts and report on the tables written.

If no output directory is given, a new one under `spark.checkpoint.dir` is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hiremart.model import open_model
from hiremart.plans.layers import build_gold, build_silver
from hiremart.reports.performance import firm_measures
from hiremart.session import new_work_dir
from hiremart.warehouse import open_tables
