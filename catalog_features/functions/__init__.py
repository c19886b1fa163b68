"""Column expressions used across the jobs."""

from .columns import (
    as_double,
    first_rank_entry,
    impute_text,
    primary_category,
    related_count,
    related_ids,
    tokenize,
)

__all__ = [
    "as_double",
    "first_rank_entry",
    "impute_text",
    "primary_category",
    "related_count",
    "related_ids",
    "tokenize",
]
