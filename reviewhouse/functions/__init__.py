"""Column expressions shared by the warehouse dataflows."""

from reviewhouse.functions.parsing import (
    day_of,
    floor_days_between,
    month_of,
    parse_datetime,
    parse_whole_number,
)
from reviewhouse.functions.text import (
    adjacent_pairs,
    content_hash,
    tokens,
    word_count,
)

__all__ = [
    "adjacent_pairs",
    "content_hash",
    "day_of",
    "floor_days_between",
    "month_of",
    "parse_datetime",
    "parse_whole_number",
    "tokens",
    "word_count",
]
