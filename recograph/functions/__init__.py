"""Column expressions: scalar functions used by the catalogue and ranking operators."""

from recograph.functions.columns import (
    avg_play_time,
    influence_label,
    normalize_name,
    player_range,
    rating_category,
    recommendation_count,
    safe_cast,
    truncate_title,
)

__all__ = [
    "avg_play_time",
    "influence_label",
    "normalize_name",
    "player_range",
    "rating_category",
    "recommendation_count",
    "safe_cast",
    "truncate_title",
]
