"""Schemas of the small tables that tests build."""

RATING_SCHEMA = "movie_id bigint, user_id bigint, rating int, rated_on date, loaded_at timestamp_ntz"
TITLE_SCHEMA = "movie_id bigint, year_raw string, title string"
FOLLOW_SCHEMA = "user_id bigint, follower_id bigint"
