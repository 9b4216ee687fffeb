"""SQL names for the detector's list functions.

``register_sql_functions`` defines two session functions as SQL bodies, not
Python UDFs, so they are inlined into the plan and run in generated code on
batch and streaming queries alike:

* ``label_ratio(types ARRAY<STRING>) -> DOUBLE``: numerator/denominator
  label counts, +Infinity / NaN on an empty denominator, -1.0 for null.
* ``distinct_count(values ARRAY<INT>) -> INT``: distinct non-null elements,
  -1 for null.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from clickwatch.functions.labels import check_label


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_sql_functions(
    spark: SparkSession,
    numerator: str = "click",
    denominator: str = "view",
    ratio_name: str = "label_ratio",
    distinct_name: str = "distinct_count",
) -> None:
    """Register the ratio and distinct-count functions for this session."""
    num = _sql_string(check_label(numerator))
    den = _sql_string(check_label(denominator))
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {ratio_name}(types ARRAY<STRING>)
        RETURNS DOUBLE
        RETURN CASE
          WHEN types IS NULL THEN -1.0D
          WHEN size(filter(types, x -> lower(x) = lower({den}))) > 0
            THEN CAST(size(filter(types, x -> lower(x) = lower({num}))) AS DOUBLE)
                 / size(filter(types, x -> lower(x) = lower({den})))
          WHEN size(filter(types, x -> lower(x) = lower({num}))) > 0 THEN CAST('Infinity' AS DOUBLE)
          ELSE CAST('NaN' AS DOUBLE)
        END
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {distinct_name}(vals ARRAY<INT>)
        RETURNS INT
        RETURN CASE WHEN vals IS NULL THEN -1 ELSE size(array_distinct(array_compact(vals))) END
        """
    )
