"""revlens: Spark-native operators for product-review sentiment data.

Every public operator takes and returns DataFrames (or takes a SparkSession and
table paths) so it composes into larger jobs and lets Catalyst plan the work.
"""

from revlens.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
