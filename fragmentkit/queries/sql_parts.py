"""Shared DuckDB SQL snippets used to compute the queries' expected results."""

VALID_RATING = "rating BETWEEN 0 AND 5"
RANGE_FRAGMENT_5_EXPR = "greatest(ceil(rating) - 1, 0)::INT"
RANGE_FRAGMENT_12_EXPR = "len([i FOR i IN range(1, 12) IF rating > 5 * i / 12])::INT"

VALID_RATINGS = (
    f"(SELECT *, {RANGE_FRAGMENT_5_EXPR} AS fragment FROM ratings WHERE {VALID_RATING})"
)
DISTINCT_INSERTS = "(SELECT DISTINCT * FROM rating_inserts)"

IS_RATING_LINE = r"regexp_full_match(line, '\d{1,18}::\d{1,18}::-?\d+(\.\d+)?::\d+\r?')"

VALID_RATING_LINES = f"""(
    SELECT line_no, try_cast(split_part(line, '::', 1) AS BIGINT) AS userid,
           try_cast(split_part(line, '::', 2) AS BIGINT) AS movieid,
           try_cast(split_part(line, '::', 3) AS DOUBLE) AS rating
    FROM rating_lines WHERE {IS_RATING_LINE})"""

VALID_MOVIE_LINES = r"""(
    SELECT line_no, try_cast(f[1] AS BIGINT) AS movieid1, nullif(f[2], '\N') AS title, nullif(f[3], '\N') AS genre
    FROM (SELECT line_no, string_split(line, '_') AS f FROM movie_lines)
    WHERE len(f) = 3 AND regexp_full_match(f[1], '\d{1,18}|\\N') AND length(f[2]) <= 100 AND length(f[3]) <= 100)"""


def number(expr: str) -> str:
    pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast(trim({expr}, ' ') AS DOUBLE) END"


def miles(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""2 * 3959 * asin(sqrt(least(1, pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))"""


def placed(table: str) -> str:
    """Build a subquery that selects rows with valid coordinates, parsed into `lat` and `lon`."""
    return f"""(
    SELECT * FROM (SELECT *, {number("latitude::VARCHAR")} AS lat, {number("longitude::VARCHAR")} AS lon FROM {table})
    WHERE abs(lat) <= 90 AND abs(lon) <= 180)"""


TAGGED_RECORDS = f"""(
    SELECT * FROM (
        SELECT line_no, split_part(line, ', ', 1) AS tag, {number("split_part(line, ', ', 2)")} AS join_key, line
        FROM tagged_lines)
    WHERE join_key IS NOT NULL)"""

TAGGED_PAIRS = f"{TAGGED_RECORDS} r JOIN {TAGGED_RECORDS} s ON r.join_key = s.join_key AND r.tag = 'R' AND s.tag = 'S'"

FILE_ARRAYS = """(
    SELECT file_id, json_valid(body) AS is_json,
           json_extract(CASE WHEN json_valid(body) THEN body END, '$.BusinessRecords') AS elements
    FROM business_files)"""

JSON_RECORDS = f"""(
    SELECT * FROM (
        SELECT file_id, generate_subscripts(items, 1) - 1 AS record_no, unnest(items) AS record
        FROM (SELECT file_id, json_extract(elements, '$[*]') AS items FROM {FILE_ARRAYS}))
    WHERE json_type(record) = 'OBJECT')"""

BUSINESS_RECORDS = f"""(
    SELECT file_id, record_no::INT AS record_no, record ->> 'name' AS name, record ->> 'full_address' AS full_address,
           record ->> 'city' AS city, record ->> 'state' AS state,
           CASE WHEN json_type(record, '$.categories') = 'ARRAY' THEN record ->> '$.categories[*]' END AS categories,
           {number("(record ->> 'latitude')")} AS latitude, {number("(record ->> 'longitude')")} AS longitude
    FROM {JSON_RECORDS})"""

# Join each nearby request to every business that has all of its categories, with no distance limit.
REQUEST_CANDIDATES = f"""(
    SELECT request_id, max_distance, business_id, {miles("r.lat", "r.lon", "b.lat", "b.lon")} AS distance_miles
    FROM {placed("search_requests")} r JOIN {placed("businesses")} b ON list_has_all(b.categories, r.categories)
    WHERE kind = 'nearby' AND len(r.categories) > 0 AND list_count(r.categories) = len(r.categories))"""

REQUEST_MATCHES = f"""(
    SELECT request_id, business_id, distance_miles FROM {REQUEST_CANDIDATES}
    WHERE distance_miles <= max_distance AND NOT isnan(max_distance))"""
