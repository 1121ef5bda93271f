"""Structured Streaming jobs over the ratings table."""

from amity.streaming.ratings import (
    HourlyCounts, add_unseen, current_rating_table, hourly_counts, movie_rating_state, movie_rating_table, ratings_stream,
    run_batches, run_to_completion, typed_valid, valid_rating_versions, validate_ratings,
)
