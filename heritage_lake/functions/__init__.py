"""Column functions used by the operators."""

from heritage_lake.functions.text import (
    NON_SPACE_PATTERN,
    composed,
    is_blank,
    is_nonblank,
    nonblank_or_null,
    single_spaced,
)

__all__ = ["NON_SPACE_PATTERN", "composed", "is_blank", "is_nonblank", "nonblank_or_null", "single_spaced"]
