"""DataFrame-to-DataFrame operators of the catalogue ETL and its reports."""

from heritage_lake.operators.counting import (
    NoCleanRowsError,
    count_clean,
    curation_counts,
    require_rows,
    row_count,
    value_counts,
)
from heritage_lake.operators.limits import (
    DEFAULT_CAP,
    DEFAULT_LIMITS,
    bounded_count,
    cap_file_rows,
    cap_rows,
    count_then_limit,
    size_sweep,
    top_k,
)
from heritage_lake.operators.profiling import schema_profile
from heritage_lake.operators.projection import (
    CURATED_COLUMNS,
    CURATED_NAMES,
    flatten_structs,
    project,
    project_rename,
    to_curated,
)
from heritage_lake.operators.ranking import (
    REPORT_KEYS,
    approx_distinct_values,
    dimension_report,
    objects_by_period,
    ranked_values,
    top_museums,
    top_typologies,
    top_values,
    value_distributions,
)

__all__ = [
    "CURATED_COLUMNS", "CURATED_NAMES", "DEFAULT_CAP", "DEFAULT_LIMITS", "REPORT_KEYS",
    "approx_distinct_values", "bounded_count", "cap_file_rows", "cap_rows", "count_clean",
    "count_then_limit", "curation_counts", "dimension_report", "flatten_structs",
    "NoCleanRowsError", "objects_by_period", "project", "project_rename", "ranked_values",
    "require_rows", "row_count", "schema_profile", "size_sweep", "to_curated", "top_k",
    "top_museums", "top_typologies", "top_values", "value_counts", "value_distributions",
]
