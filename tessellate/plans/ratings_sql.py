"""Reference statements in DuckDB's SQL dialect for the rating jobs, used to check them.

Each constant reads the tables as views named like them (``rating_lines``, ``rating_feed``, ...)
and states what the job of the same name returns. Exact buckets use integer arithmetic on
ratings scaled to millionths.
"""

# Characters trimmed from dump fields: space, tab, CR and U+FEFF.
_T = "' ' || chr(9) || chr(13) || chr(65279)"
_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?[0-9]+(\.[0-9]+)?'"

PERMISSIVE_RATINGS_SQL = f"""
permissive AS (
  SELECT line_id, TRY_CAST(f1 AS BIGINT) AS user_id, TRY_CAST(f2 AS DOUBLE) AS rating,
         CAST(TRY_CAST(f2 AS DECIMAL(18,6)) * 1000000 AS HUGEINT) AS units
  FROM (SELECT line_id, trim(string_split(value, ',')[1], {_T}) AS f1,
               trim(string_split(value, ',')[2], {_T}) AS f2 FROM rating_lines)
  WHERE regexp_full_match(f1, {_INT}) AND regexp_full_match(f2, {_DEC})
    AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND TRY_CAST(f2 AS DECIMAL(18,6)) IS NOT NULL
)"""

# Floor and truncation of 10 × units / (n × 10^6), exactly, on HUGEINT.
_NUM = "(10 * sum(units))"
_DEN = "(count(*) * 1000000)"
FLOOR_BUCKET = f"CAST(({_NUM} - ((({_NUM} % {_DEN}) + {_DEN}) % {_DEN})) // {_DEN} AS BIGINT)"
TRUNC_BUCKET = f"CAST(({_NUM} - ({_NUM} % {_DEN})) // {_DEN} AS BIGINT)"

USER_SCORES_SQL = f"""
scores AS (SELECT user_id, count(*) AS n_ratings, {FLOOR_BUCKET} AS bucket FROM permissive GROUP BY user_id)"""

RATINGS_READ_PERMISSIVE_SQL = f"WITH {PERMISSIVE_RATINGS_SQL} SELECT line_id, user_id, rating FROM permissive"

USER_AVERAGE_SQL = f"WITH {PERMISSIVE_RATINGS_SQL}, {USER_SCORES_SQL} SELECT user_id, n_ratings, bucket FROM scores"

USER_AVERAGE_TRUNCATE_SQL = f"""WITH {PERMISSIVE_RATINGS_SQL}
SELECT user_id, {TRUNC_BUCKET} AS bucket FROM permissive GROUP BY user_id"""

USER_SCORES_ROUNDTRIP_SQL = f"WITH {PERMISSIVE_RATINGS_SQL}, {USER_SCORES_SQL} SELECT user_id, bucket FROM scores"

RATING_HISTOGRAM_SQL = f"""WITH {PERMISSIVE_RATINGS_SQL}, {USER_SCORES_SQL}
SELECT bucket / 10 AS avg_rating, count(*) AS n_users FROM scores GROUP BY bucket"""

HISTOGRAM_PREVIEW_SQL = f"""WITH {PERMISSIVE_RATINGS_SQL}, {USER_SCORES_SQL},
hist AS (SELECT bucket / 10 AS avg_rating, count(*) AS n_users FROM scores GROUP BY bucket)
SELECT CAST(row_number() OVER (ORDER BY avg_rating) AS INTEGER) AS rank, avg_rating, n_users
FROM hist QUALIFY rank <= 20"""

RATING_VALUE_COUNTS_SQL = f"""WITH {PERMISSIVE_RATINGS_SQL}
SELECT rating, count(*) AS n_lines, count(*) / (SELECT count(*) FROM permissive) AS share
FROM permissive GROUP BY rating"""

USER_ACTIVITY_HISTOGRAM_SQL = f"""WITH {PERMISSIVE_RATINGS_SQL},
per_user AS (SELECT user_id, count(*) AS n FROM permissive GROUP BY user_id)
SELECT CAST(length(bin(n)) - 1 AS INTEGER) AS activity_bucket, count(*) AS n_users, sum(n) AS n_lines
FROM per_user GROUP BY 1"""

TOP_RATERS_SQL = f"""WITH {PERMISSIVE_RATINGS_SQL},
per_user AS (SELECT user_id, count(*) AS n_lines FROM permissive GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, user_id) AS INTEGER) AS rank, user_id, n_lines,
       n_lines / (SELECT count(*) FROM permissive) AS share
FROM per_user QUALIFY rank <= 20"""

HISTOGRAM_BY_COUNTRY_SQL = f"""WITH {PERMISSIVE_RATINGS_SQL}, {USER_SCORES_SQL},
prof AS (SELECT user_id, nullif(upper(trim(country)), '') AS country FROM user_profiles)
SELECT p.country, s.bucket / 10 AS avg_rating, count(*) AS n_users
FROM scores s LEFT JOIN prof p USING (user_id) GROUP BY p.country, s.bucket"""

CLASSIFIED_LINES_SQL = f"""
split_lines AS (
  SELECT line_id, src_file, line_no, value, trim(value, {_T}) AS tv,
         trim(parts[1], {_T}) AS f1, trim(parts[2], {_T}) AS f2, trim(parts[3], {_T}) AS f3, len(parts) AS nf
  FROM (SELECT *, string_split(value, ',') AS parts FROM rating_lines)
),
typed AS (
  SELECT *, TRY_CAST(regexp_extract(tv, '^([+-]?[0-9]+):$', 1) AS BIGINT) AS hdr,
         coalesce(regexp_full_match(f1, {_INT}) AND regexp_full_match(f2, {_DEC})
                  AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND TRY_CAST(f2 AS DECIMAL(18,6)) IS NOT NULL, false) AS ok,
         TRY_CAST(f2 AS DECIMAL(18,6)) AS rv
  FROM split_lines
),
kinds AS (
  SELECT *, CASE WHEN tv = '' THEN 'blank'
                 WHEN regexp_full_match(tv, '[+-]?[0-9]+:') AND hdr IS NOT NULL THEN 'header'
                 WHEN ok AND rv BETWEEN 1 AND 5 AND nf <= 3 THEN 'valid'
                 WHEN ok AND NOT (rv BETWEEN 1 AND 5) THEN 'range' ELSE 'parse' END AS kind
  FROM typed
)"""

VALID_RATINGS_SQL = f"""{CLASSIFIED_LINES_SQL},
with_items AS (
  SELECT *, last_value(CASE WHEN kind = 'header' THEN hdr END IGNORE NULLS) OVER (
              PARTITION BY src_file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS item_id
  FROM kinds WHERE kind IN ('header', 'valid')
),
valid AS (
  SELECT line_id, item_id, TRY_CAST(f1 AS BIGINT) AS user_id, TRY_CAST(f2 AS DOUBLE) AS rating,
         CASE WHEN regexp_full_match(substr(f3, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(substr(f3, 1, 10), '%Y-%m-%d') AS DATE) END AS rated_on
  FROM with_items WHERE kind = 'valid'
)"""

RATINGS_INGEST_SQL = f"WITH {VALID_RATINGS_SQL} SELECT line_id, item_id, user_id, rating, rated_on FROM valid"

LINES_STREAM_INGEST_SQL = RATINGS_INGEST_SQL

RATINGS_QUARANTINE_SQL = f"""WITH {CLASSIFIED_LINES_SQL}
SELECT line_id, src_file, line_no, value, kind AS reason FROM kinds WHERE kind IN ('range', 'parse')"""

ITEM_AVERAGE_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM valid WHERE item_id IS NOT NULL GROUP BY item_id"""

TOP_ITEMS_BY_MEAN_SQL = f"""WITH {VALID_RATINGS_SQL},
stats AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS mean_rating
          FROM valid WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) >= 50),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, n_ratings DESC, item_id) AS INTEGER) AS rank, *
           FROM stats QUALIFY rank <= 10)
SELECT r.rank, r.item_id, regexp_replace(trim(regexp_replace(t.title, '\\s+', ' ', 'g')), '^\\s+|\\s+$', '', 'g') AS title,
       r.n_ratings, r.mean_rating
FROM ranked r LEFT JOIN titles t USING (item_id)"""

RATINGS_PER_MONTH_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT CAST(date_trunc('month', rated_on) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM valid GROUP BY 1"""

REPEATED_RATINGS_SQL = f"""WITH {VALID_RATINGS_SQL}
SELECT user_id, item_id, count(*) AS n_lines, count(DISTINCT rating) AS n_values, min(line_id) AS first_line_id
FROM valid WHERE item_id IS NOT NULL GROUP BY user_id, item_id HAVING count(*) >= 2"""

_DEDUPED_FEED = """
deduped AS (
  SELECT event_id, user_id, item_id, rating, rated_at, received_at, device FROM rating_feed
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
)"""

_CURRENT_FEED = _DEDUPED_FEED + """,
current AS (
  SELECT user_id, item_id, rating, rated_at, event_id
  FROM deduped
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) = 1
)"""

FEED_DEDUPE_SQL = f"WITH {_DEDUPED_FEED} SELECT * FROM deduped"

FEED_CURRENT_RATINGS_SQL = f"WITH {_CURRENT_FEED} SELECT * FROM current"

_FEED_NUM = "(10 * sum(CAST(rating * 1000000 AS HUGEINT)))"
FEED_USER_AVERAGE_STREAM_SQL = f"""WITH {_CURRENT_FEED}
SELECT user_id, count(*) AS n_items,
       CAST(({_FEED_NUM} - ((({_FEED_NUM} % {_DEN}) + {_DEN}) % {_DEN})) // {_DEN} AS BIGINT) AS bucket
FROM current GROUP BY user_id"""

FEED_HISTOGRAM_STREAM_SQL = f"""WITH per_user AS ({FEED_USER_AVERAGE_STREAM_SQL})
SELECT bucket / 10 AS avg_rating, count(*) AS n_users FROM per_user GROUP BY bucket"""

FEED_ITEM_AVERAGE_STREAM_SQL = f"""WITH {_CURRENT_FEED}
SELECT item_id, count(*) AS n_users, avg(rating) AS mean_rating FROM current GROUP BY item_id"""

_VALID_EVENT = "user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 1 AND 5"

FEED_DAILY_COUNTS_SQL = f"""WITH {_DEDUPED_FEED},
v AS (SELECT *, received_at > rated_at + INTERVAL 48 HOUR AS late FROM deduped WHERE {_VALID_EVENT})
SELECT CAST(rated_at AS DATE) AS day, count(*) FILTER (WHERE NOT late) AS n_on_time,
       count(*) FILTER (WHERE late) AS n_late, avg(rating) FILTER (WHERE NOT late) AS mean_rating
FROM v GROUP BY 1"""

_DEVICE = "coalesce(nullif(lower(trim(device)), ''), 'unknown')"

FEED_HOURLY_DEVICE_COUNTS_SQL = f"""WITH {_DEDUPED_FEED}
SELECT date_trunc('hour', received_at) AS hour, {_DEVICE} AS device, count(*) AS n_events,
       count(*) FILTER (WHERE rating IS NULL) AS n_null_rating
FROM deduped GROUP BY 1, 2"""

FEED_INGEST_STREAM_SQL = f"""WITH {_DEDUPED_FEED}
SELECT event_id, user_id, item_id, rating, rated_at, received_at, {_DEVICE} AS device
FROM deduped WHERE {_VALID_EVENT}"""

SIMILAR_ITEMS_SQL = f"""WITH {VALID_RATINGS_SQL},
rated AS (SELECT user_id, item_id, avg(rating) AS r FROM valid WHERE item_id IS NOT NULL GROUP BY user_id, item_id),
norms AS (SELECT item_id, sqrt(sum(r * r)) AS norm FROM rated GROUP BY item_id),
pairs AS (
  SELECT x.item_id, y.item_id AS other_item_id, sum(x.r * y.r) AS dot, count(*) AS n_common
  FROM rated x JOIN rated y ON x.user_id = y.user_id AND x.item_id <> y.item_id
  GROUP BY x.item_id, y.item_id HAVING count(*) >= 5
),
scored AS (
  SELECT p.item_id, other_item_id, round(dot / (n1.norm * n2.norm), 6) AS similarity, n_common
  FROM pairs p JOIN norms n1 ON n1.item_id = p.item_id JOIN norms n2 ON n2.item_id = p.other_item_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id) AS INTEGER) AS rank,
       other_item_id, similarity, n_common
FROM scored QUALIFY rank <= 10"""

GENRE_TRENDS_SQL = f"""WITH {VALID_RATINGS_SQL},
tags AS (SELECT DISTINCT item_id, lower(trim(tag, ' ' || chr(9) || chr(10) || chr(13))) AS genre
         FROM (SELECT item_id, unnest(genres) AS tag FROM titles)),
named AS (SELECT * FROM tags WHERE genre <> '')
SELECT genre, CAST(year(rated_on) AS INTEGER) AS year, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM valid LEFT JOIN named USING (item_id) GROUP BY 1, 2"""

_VALID_FEED = f"{_DEDUPED_FEED}, events AS (SELECT * FROM deduped WHERE {_VALID_EVENT})"

RATING_HISTORY_SQL = f"""WITH {_VALID_FEED},
single AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY user_id, item_id, rated_at ORDER BY event_id DESC) = 1),
marked AS (SELECT *, lag(rating) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS before FROM single)
SELECT user_id, item_id, rated_at AS valid_from,
       lead(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS valid_to, rating
FROM marked WHERE before IS NULL OR before <> rating"""

SIGNUP_RETENTION_SQL = f"""WITH {_VALID_FEED},
cohorts AS (SELECT user_id, joined_at, CAST(date_trunc('month', joined_at) AS DATE) AS cohort FROM user_profiles),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, CAST(date_diff('month', c.cohort, CAST(date_trunc('month', e.rated_at) AS DATE)) AS INTEGER) AS months_since,
       count(DISTINCT e.user_id) AS n_active, any_value(cohort_size) AS cohort_size,
       count(DISTINCT e.user_id) / any_value(cohort_size) AS share
FROM events e JOIN cohorts c ON c.user_id = e.user_id AND e.rated_at >= c.joined_at JOIN sizes s ON s.cohort = c.cohort
GROUP BY 1, 2"""

CLEAN_DUMP_SQL = f"""WITH {VALID_RATINGS_SQL},
plain AS (
  SELECT v.item_id, v.line_id, concat_ws(',', v.user_id, CAST(v.rating AS VARCHAR), strftime(v.rated_on, '%Y-%m-%d')) AS text
  FROM valid v WHERE v.item_id IS NOT NULL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY line_id) AS line, regexp_replace(text, '\\.0(,|$)', '\\1') AS value FROM plain
UNION ALL SELECT DISTINCT item_id, 0, item_id || ':' FROM plain"""

RATINGS_MATRIX_SQL = f"""WITH {VALID_RATINGS_SQL},
rated AS (SELECT user_id, item_id, avg(rating) AS v FROM valid WHERE item_id IS NOT NULL GROUP BY user_id, item_id)
SELECT user_id, item_id, dense_rank() OVER (ORDER BY user_id) - 1 AS i, dense_rank() OVER (ORDER BY item_id) - 1 AS j, v
FROM rated"""
