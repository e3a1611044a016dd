"""Each report with SQL that states its result is compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from revlens.plans import reports
from revlens.sql import oracle_queries
from tests.conftest import data_dir
from tests.frames import assert_same, pandas_rows, spark_rows

TABLES = ("source_reviews", "review_rows", "feedback_lines", "intake_files", "api_requests", "metric_samples",
          "drift_checks", "stage_timings", "model_candidates")
# float sums can differ in the last digits with summation order
DIGITS = {"score_reviews": 5, "explain_predictions": 5, "train_naive_bayes": 6, "tfidf_features": 6}


def duck(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, scale):
    base = data_dir(scale) if scale != "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got_df = getattr(reports, name)(spark, base)
    want = duck(base).sql(oracle_queries()[name]).df()
    digits = DIGITS.get(name, 6)
    assert_same(spark_rows(got_df, digits), pandas_rows(want, got_df.columns, digits), name)
