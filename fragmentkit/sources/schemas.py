"""Schemas of the tables used by the library."""

TABLE_SCHEMAS = {
    "ratings": "load_seq bigint, userid bigint, movieid bigint, rating double, rated_at timestamp",
    "rating_lines": "line_no bigint, file_name string, line string",
    "rating_inserts": "insert_id bigint, userid bigint, movieid bigint, rating double, rated_at timestamp",
    "rating_queries": "query_id bigint, min_rating double, max_rating double",
    "fragment_rows": "scheme string, fragment int, userid bigint, movieid bigint, rating double",
    "round_robin_rows": "batch_id bigint, fragment int, userid bigint, movieid bigint, rating double",
    "movies": "movieid1 bigint, title string, genre string",
    "movie_lines": "line_no bigint, line string",
    "tagged_lines": "line_no bigint, line string",
    "businesses": """business_id bigint, name string, full_address string, city string, state string,
        categories array<string>, latitude string, longitude string""",
    "business_files": "file_id bigint, file_name string, body string",
    "search_requests": """request_id bigint, kind string, city_pattern string,
        categories array<string>, latitude string, longitude string, max_distance double""",
}
