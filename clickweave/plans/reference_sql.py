"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant reads the source tables registered as views under their own names
(bronze_events, content_catalog, ad_campaigns, price_bars) and computes the same result
as the Spark job of that name, single-node. The test suite compares the two.
"""

from __future__ import annotations

_CONTENT = "'content_play','content_pause','content_resume','content_complete','content_abandon'"
_TYPES = (
    "'page_view','search','content_play','content_pause','content_resume','content_complete',"
    "'content_abandon','ad_impression','ad_click','conversion','add_to_watchlist','subscription_change'"
)


def _pct(part: str, whole: str, scale: int = 2, precision: int = 5) -> str:
    """Half-up percentage in integer arithmetic, null on a zero whole."""
    f = 10**scale
    return (
        f"CASE WHEN ({whole}) <> 0 THEN CAST(CAST((({part}) * {200 * f} + ({whole})) // (2 * ({whole})) AS DECIMAL(38,0))"
        f" / {f} AS DECIMAL({precision},{scale})) END"
    )


def _ratio(num: str, den: str, scale: int, precision: int = 38) -> str:
    """Half-up ratio of non-negative integers in integer arithmetic, null on a zero den."""
    f = 10**scale
    return (
        f"CASE WHEN ({den}) <> 0 THEN CAST(CAST((({num}) * {2 * f} + ({den})) // (2 * ({den})) AS DECIMAL(38,0))"
        f" / {f} AS DECIMAL({precision},{scale})) END"
    )


_SECS = "(epoch_us({0}) // 1000000)"

# Parsed event time and validation status of every bronze row.
TAGGED_CTE = rf"""
tagged AS (
  SELECT b.*,
    CASE WHEN regexp_full_match(event_timestamp, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]\d{{2}}:\d{{2}})')
         THEN timezone('UTC', try_cast(event_timestamp AS TIMESTAMPTZ)) END AS ts
  FROM bronze_events b
),
status AS (
  SELECT *, CASE
    WHEN event_id IS NULL OR regexp_full_match(event_id, '\s*') THEN 'FAIL: null event_id'
    WHEN user_id IS NULL OR regexp_full_match(user_id, '\s*') THEN 'FAIL: null user_id'
    WHEN event_type IS NULL OR regexp_full_match(event_type, '\s*') THEN 'FAIL: null event_type'
    WHEN ts IS NULL THEN 'FAIL: invalid timestamp'
    WHEN event_type NOT IN ({_TYPES}) THEN 'FAIL: unknown event_type'
    ELSE 'PASS' END AS validation_status
  FROM tagged
),
valid AS (SELECT * EXCLUDE (validation_status) FROM status WHERE validation_status = 'PASS'),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts, ingested_at NULLS FIRST,
      user_id NULLS FIRST, session_id NULLS FIRST, event_type NULLS FIRST, event_timestamp NULLS FIRST,
      device_type NULLS FIRST, app_version NULLS FIRST, properties NULLS FIRST) AS rn
    FROM valid) WHERE rn = 1
)"""

# Deduplicated events with flat (1800 s) and activity-aware session columns and streak numbers.
SESSION_CTE = TAGGED_CTE + rf""",
ordered AS (
  SELECT d.*, lag(ts) OVER w AS prev_ts, lag(event_type) OVER w AS prev_type
  FROM deduped d WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
gaps AS (
  SELECT *, {_SECS.format('ts')} - {_SECS.format('prev_ts')} AS gap_seconds,
    (prev_ts IS NOT NULL AND event_type IN ({_CONTENT}) AND prev_type IN ({_CONTENT})) AS is_content_continuation
  FROM ordered
),
flags AS (
  SELECT *,
    CASE WHEN is_content_continuation THEN 3600 ELSE 1800 END AS effective_timeout,
    CASE WHEN prev_ts IS NULL OR gap_seconds > 1800 THEN 1 ELSE 0 END AS is_new_session,
    CASE WHEN prev_ts IS NULL OR gap_seconds > (CASE WHEN is_content_continuation THEN 3600 ELSE 1800 END)
         THEN 1 ELSE 0 END AS is_new_session_aware,
    CASE WHEN event_type IN ({_CONTENT}) AND (prev_ts IS NULL OR prev_type NOT IN ({_CONTENT}) OR gap_seconds > 900)
         THEN 1 ELSE 0 END AS streak_start
  FROM gaps
),
numbered AS (
  SELECT *,
    sum(is_new_session) OVER w AS session_number,
    sum(is_new_session_aware) OVER w AS session_number_aware,
    sum(streak_start) OVER w AS viewing_streak_number
  FROM flags WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING)
),
events AS (
  SELECT *, md5(user_id || '_' || CAST(session_number AS VARCHAR)) AS computed_session_id,
    md5(user_id || '_aware_' || CAST(session_number_aware AS VARCHAR)) AS computed_session_id_aware
  FROM numbered
),
fact_sessions AS (
  SELECT any_value(computed_session_id_aware) AS session_id, user_id, min(device_type) AS device_type,
    min(app_version) AS app_version, min(ts) AS session_start, max(ts) AS session_end,
    CAST({_SECS.format('max(ts)')} - {_SECS.format('min(ts)')} AS INTEGER) AS duration_seconds,
    CAST(count(*) AS INTEGER) AS event_count,
    CAST(count_if(event_type = 'content_play') AS INTEGER) AS content_plays,
    CAST(count_if(event_type = 'content_complete') AS INTEGER) AS content_completes,
    CAST(count_if(event_type = 'content_abandon') AS INTEGER) AS content_abandons,
    CAST(count_if(event_type = 'search') AS INTEGER) AS searches,
    CAST(count_if(event_type = 'ad_impression') AS INTEGER) AS ad_impressions,
    CAST(count_if(event_type = 'ad_click') AS INTEGER) AS ad_clicks,
    CAST(count_if(event_type = 'conversion') AS INTEGER) AS conversions,
    CAST(min(ts) AS DATE) AS session_date, CAST(hour(min(ts)) AS INTEGER) AS session_hour,
    CASE WHEN count(*) = 1 THEN 1 ELSE 0 END AS is_bounce
  FROM events GROUP BY user_id, session_number_aware
),
payload AS (
  SELECT e.*,
    CASE WHEN json_valid(properties) AND json_type(properties) = 'OBJECT' THEN properties END AS pj
  FROM events e
),
typed AS (
  SELECT *,
    json_extract_string(pj, '$.content_id') AS p_content_id,
    json_extract_string(pj, '$.content_quality') AS p_content_quality,
    json_extract_string(pj, '$.campaign_id') AS p_campaign_id,
    json_extract_string(pj, '$.advertiser_id') AS p_advertiser_id,
    json_extract_string(pj, '$.impression_event_id') AS p_impression_event_id,
    json_extract_string(pj, '$.click_event_id') AS p_click_event_id,
    try_cast(json_extract_string(pj, '$.conversion_value') AS DECIMAL(10,2)) AS p_conversion_value,
    CASE WHEN regexp_full_match(json_extract_string(pj, '$.position_seconds'), '[+-]?\d+')
         THEN try_cast(json_extract_string(pj, '$.position_seconds') AS INTEGER) END AS p_position_seconds,
    CASE WHEN regexp_full_match(json_extract_string(pj, '$.watch_duration_seconds'), '[+-]?\d+')
         THEN try_cast(json_extract_string(pj, '$.watch_duration_seconds') AS INTEGER) END AS p_watch_duration_seconds,
    CASE WHEN regexp_full_match(json_extract_string(pj, '$.content_duration_seconds'), '[+-]?\d+')
         THEN try_cast(json_extract_string(pj, '$.content_duration_seconds') AS INTEGER) END AS p_content_duration_seconds
  FROM payload
),
fact_content_engagement AS (
  SELECT event_id AS engagement_id, user_id, computed_session_id_aware AS session_id, p_content_id AS content_id,
    event_type, ts AS play_timestamp,
    CASE event_type WHEN 'content_complete' THEN p_watch_duration_seconds
                    WHEN 'content_abandon' THEN p_position_seconds END AS watch_duration_seconds,
    p_content_duration_seconds AS content_duration_seconds,
    CAST(CASE WHEN (CASE event_type WHEN 'content_complete' THEN p_watch_duration_seconds
                    WHEN 'content_abandon' THEN p_position_seconds END) IS NOT NULL AND p_content_duration_seconds > 0
         THEN least(1.00, {_ratio("CASE event_type WHEN 'content_complete' THEN p_watch_duration_seconds ELSE p_position_seconds END", "p_content_duration_seconds", 2)}) END AS DECIMAL(5,2)) AS completion_rate,
    CASE WHEN event_type = 'content_complete' THEN 1 ELSE 0 END AS is_completed,
    CASE WHEN event_type = 'content_abandon' THEN 1 ELSE 0 END AS is_abandoned,
    p_content_quality AS content_quality, CAST(ts AS DATE) AS engagement_date
  FROM typed WHERE event_type IN ('content_play', 'content_complete', 'content_abandon')
),
typed_ad_events AS (
  SELECT event_id, event_type, user_id, computed_session_id_aware AS session_id, ts,
    p_campaign_id AS campaign_id, p_advertiser_id AS advertiser_id,
    CASE WHEN event_type = 'ad_click' THEN p_impression_event_id END AS impression_event_id,
    CASE WHEN event_type = 'conversion' THEN p_click_event_id END AS click_event_id,
    CASE WHEN event_type = 'conversion' THEN p_conversion_value END AS conversion_value
  FROM typed WHERE event_type IN ('ad_impression', 'ad_click', 'conversion')
),
fact_ad_attribution AS (
  SELECT i.event_id AS attribution_id, i.user_id, i.session_id, i.campaign_id, i.advertiser_id,
    i.event_id AS impression_event_id, c.event_id AS click_event_id, v.event_id AS conversion_event_id,
    i.ts AS impression_timestamp, c.ts AS click_timestamp, v.ts AS conversion_timestamp,
    CAST({_SECS.format('c.ts')} - {_SECS.format('i.ts')} AS INTEGER) AS time_to_click_seconds,
    CAST({_SECS.format('v.ts')} - {_SECS.format('c.ts')} AS INTEGER) AS time_to_conversion_seconds,
    v.conversion_value, CAST(i.ts AS DATE) AS attribution_date
  FROM (SELECT * FROM typed_ad_events WHERE event_type = 'ad_impression') i
  LEFT JOIN (SELECT * FROM typed_ad_events WHERE event_type = 'ad_click') c ON c.impression_event_id = i.event_id
  LEFT JOIN (SELECT * FROM typed_ad_events WHERE event_type = 'conversion') v ON v.click_event_id = c.event_id
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


VALIDATION_SUMMARY = _with(
    TAGGED_CTE,
    f"""SELECT validation_status, count(*) AS row_count,
  {_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct_of_total,
  {_pct("sum(count_if(validation_status <> 'PASS')) OVER ()", 'sum(count(*)) OVER ()')} AS dead_letter_pct
FROM status GROUP BY validation_status""",
)

FIND_DUPLICATE_IDS = _with(
    TAGGED_CTE, "SELECT event_id, count(*) AS occurrence FROM valid GROUP BY event_id HAVING count(*) > 1"
)

DEDUP_EVENTS = _with(
    TAGGED_CTE,
    """SELECT event_id, user_id, session_id, event_type, event_timestamp, device_type, app_version, properties,
  ts, ingested_at FROM deduped""",
)

DEDUP_SUMMARY = _with(
    TAGGED_CTE,
    f"""SELECT b AS rows_before, a AS rows_after, b - a AS rows_removed,
  coalesce({_pct('b - a', 'b')}, 0) AS removed_pct,
  coalesce({_pct('b - a', 'b')}, 0) BETWEEN 1 AND 3 AS within_band
FROM (SELECT (SELECT count(*) FROM valid) AS b, (SELECT count(*) FROM deduped) AS a)""",
)

SESSIONIZE_FLAT = _with(
    SESSION_CTE,
    """SELECT event_id, user_id, ts, gap_seconds, is_new_session, session_number, computed_session_id FROM events""",
)

SESSIONIZE_ACTIVITY_AWARE = _with(
    SESSION_CTE,
    """SELECT event_id, user_id, event_type, ts, gap_seconds, is_content_continuation, effective_timeout,
  is_new_session_aware, session_number_aware, computed_session_id_aware FROM events""",
)

FLAT_SESSION_SUMMARY = _with(
    SESSION_CTE,
    f"""SELECT computed_session_id, user_id, min(ts) AS session_start, max(ts) AS session_end,
  count(*) AS event_count, count(DISTINCT event_type) AS distinct_event_types, session_number,
  {_SECS.format('max(ts)')} - {_SECS.format('min(ts)')} AS duration_seconds
FROM events GROUP BY computed_session_id, user_id, session_number""",
)

# Native session windows must give the flat sessions, without their id and number.
SESSION_WINDOW_FLAT = _with(
    SESSION_CTE,
    f"""SELECT user_id, min(ts) AS session_start, max(ts) AS session_end,
  count(*) AS event_count, count(DISTINCT event_type) AS distinct_event_types,
  {_SECS.format('max(ts)')} - {_SECS.format('min(ts)')} AS duration_seconds
FROM events GROUP BY computed_session_id, user_id, session_number""",
)

AWARE_SESSION_SUMMARY = _with(
    SESSION_CTE,
    f"""SELECT computed_session_id_aware, user_id, min(ts) AS session_start, max(ts) AS session_end,
  count(*) AS event_count, count(DISTINCT event_type) AS distinct_event_types,
  session_number_aware AS session_number,
  {_SECS.format('max(ts)')} - {_SECS.format('min(ts)')} AS duration_seconds
FROM events GROUP BY computed_session_id_aware, user_id, session_number_aware""",
)

COMPARE_SESSIONIZATION = _with(
    SESSION_CTE,
    """SELECT user_id, sum(is_new_session) AS flat_sessions, sum(is_new_session_aware) AS aware_sessions,
  sum(is_new_session) - sum(is_new_session_aware) AS sessions_saved FROM events GROUP BY user_id""",
)

_STREAKS = f"""SELECT user_id, viewing_streak_number, min(ts) AS streak_start, max(ts) AS streak_end,
  count(*) AS content_events, count(DISTINCT event_type) AS distinct_content_types,
  count_if(event_type = 'content_play') AS titles_played,
  count_if(event_type = 'content_complete') AS titles_completed,
  count_if(event_type = 'content_abandon') AS titles_abandoned,
  {_SECS.format('max(ts)')} - {_SECS.format('min(ts)')} AS streak_duration_seconds,
  CAST(CASE WHEN count_if(event_type = 'content_play') > 0 THEN least(100, {_ratio("100 * count_if(event_type = 'content_complete')", "count_if(event_type = 'content_play')", 1)})
       ELSE 0 END AS DOUBLE) AS completion_rate
FROM events WHERE event_type IN ({_CONTENT}) GROUP BY user_id, viewing_streak_number"""

VIEWING_STREAKS = _with(SESSION_CTE, _STREAKS)

BINGE_STREAKS = _with(
    SESSION_CTE,
    f"""SELECT user_id, viewing_streak_number, titles_played, titles_completed, streak_duration_seconds,
  completion_rate FROM ({_STREAKS}) WHERE titles_played >= 3""",
)

FACT_SESSIONS = _with(SESSION_CTE, "SELECT * FROM fact_sessions")

FACT_CONTENT_ENGAGEMENT = _with(SESSION_CTE, "SELECT * FROM fact_content_engagement")

TYPED_AD_EVENTS = _with(SESSION_CTE, "SELECT * FROM typed_ad_events")

FACT_AD_ATTRIBUTION = _with(SESSION_CTE, "SELECT * FROM fact_ad_attribution")

DAILY_ACTIVE_USERS = _with(
    SESSION_CTE,
    f"""SELECT session_date AS activity_date, count(DISTINCT user_id) AS dau, count(*) AS total_sessions,
  count_if(is_bounce = 1) AS bounce_sessions, {_pct('count_if(is_bounce = 1)', 'count(*)')} AS bounce_rate_pct
FROM fact_sessions GROUP BY session_date""",
)

SESSION_DURATION_DISTRIBUTION = _with(
    SESSION_CTE,
    """SELECT duration_bucket, count(*) AS session_count,
  CAST(trunc(sum(duration_seconds) / count(duration_seconds)) AS INTEGER) AS avg_duration_in_bucket,
  count(DISTINCT user_id) AS unique_users
FROM (SELECT *, CASE WHEN duration_seconds < 60 THEN '01: 0-1 min' WHEN duration_seconds < 300 THEN '02: 1-5 min'
  WHEN duration_seconds < 900 THEN '03: 5-15 min' WHEN duration_seconds < 1800 THEN '04: 15-30 min'
  WHEN duration_seconds < 3600 THEN '05: 30-60 min' ELSE '06: 60+ min' END AS duration_bucket FROM fact_sessions)
GROUP BY duration_bucket""",
)

FUNNEL_CONVERSION = _with(
    SESSION_CTE,
    f"""SELECT t AS total_sessions, s AS sessions_with_search, p AS sessions_with_play, c AS sessions_with_complete,
  v AS sessions_with_conversion, {_pct('s', 't')} AS search_rate_pct, {_pct('p', 't')} AS play_rate_pct,
  {_pct('c', 't')} AS complete_rate_pct, {_pct('v', 't')} AS conversion_rate_pct
FROM (SELECT count(*) AS t, count_if(searches > 0) AS s, count_if(content_plays > 0) AS p,
  count_if(content_completes > 0) AS c, count_if(conversions > 0) AS v FROM fact_sessions)""",
)

DEVICE_ENGAGEMENT = _with(
    SESSION_CTE,
    f"""SELECT device_type, count(*) AS sessions,
  CAST(trunc(sum(duration_seconds) / count(duration_seconds)) AS INTEGER) AS avg_duration_sec,
  {_pct('count_if(is_bounce = 1)', 'count(*)')} AS bounce_rate_pct
FROM fact_sessions GROUP BY device_type""",
)

ATTRIBUTION_FUNNEL = _with(
    SESSION_CTE,
    """SELECT count(*) AS impressions, count(click_event_id) AS clicked, count(conversion_event_id) AS converted,
  count_if(click_event_id IS NOT NULL AND conversion_event_id IS NOT NULL) AS full_chains,
  CAST(trunc(sum(time_to_click_seconds) / count(time_to_click_seconds)) AS INTEGER) AS avg_time_to_click_sec,
  CAST(trunc(sum(time_to_conversion_seconds) / count(time_to_conversion_seconds)) AS INTEGER)
    AS avg_time_to_conversion_sec
FROM fact_ad_attribution""",
)

AD_FUNNEL_RAW = _with(
    TAGGED_CTE,
    f"""SELECT i AS impressions, c AS clicks, v AS conversions,
  coalesce({_pct('c', 'i')}, 0) AS click_rate_pct, coalesce({_pct('v', 'c')}, 0) AS conversion_rate_pct
FROM (SELECT count_if(event_type = 'ad_impression') AS i, count_if(event_type = 'ad_click') AS c,
  count_if(event_type = 'conversion') AS v FROM deduped)""",
)

LIFECYCLE_BALANCE = _with(
    TAGGED_CTE,
    """SELECT *, impressions >= clicks AND clicks >= conversions AS funnel_narrows FROM (
  SELECT count_if(event_type = 'content_play') AS plays,
    count_if(event_type IN ('content_complete', 'content_abandon')) AS endings,
    count_if(event_type = 'content_pause') AS pauses, count_if(event_type = 'content_resume') AS resumes,
    count_if(event_type = 'ad_impression') AS impressions, count_if(event_type = 'ad_click') AS clicks,
    count_if(event_type = 'conversion') AS conversions FROM deduped)""",
)

_BLANK_USER = r"(user_id IS NULL OR regexp_full_match(user_id, '\s*'))"
_BLANK_TYPE = r"(event_type IS NULL OR regexp_full_match(event_type, '\s*'))"

SCHEMA_VIOLATIONS = _with(
    TAGGED_CTE,
    f"""SELECT t AS total_events, u AS null_user, y AS null_type, b AS bad_time, u + y + b AS violations,
  coalesce({_pct('u + y + b', 't', 3, 7)}, 0) AS violation_rate_pct
FROM (SELECT count(*) AS t, count_if({_BLANK_USER}) AS u, count_if({_BLANK_TYPE}) AS y,
  count_if(ts IS NULL) AS b FROM tagged)""",
)

MALFORMED_COUNT = _with(
    TAGGED_CTE,
    f"""SELECT {_BLANK_USER} AS user_missing, {_BLANK_TYPE} AS type_missing, count(*) AS row_count
FROM tagged WHERE {_BLANK_USER} OR {_BLANK_TYPE} GROUP BY 1, 2""",
)

EVENT_TYPE_MIX = _with(
    TAGGED_CTE,
    f"""SELECT CASE WHEN {_BLANK_TYPE} THEN NULL ELSE event_type END AS event_type, count(*) AS event_count,
  {_pct('count(*)', 'sum(count(*)) OVER ()', 1, 4)} AS share_pct FROM tagged GROUP BY 1""",
)

APP_VERSION_MIX = _with(
    TAGGED_CTE,
    rf"""SELECT CASE WHEN app_version IS NULL OR regexp_full_match(app_version, '\s*') THEN NULL ELSE app_version END
  AS app_version, count(*) AS event_count, {_pct('count(*)', 'sum(count(*)) OVER ()', 1, 4)} AS share_pct
FROM tagged GROUP BY 1""",
)

DUPLICATE_STATS = _with(
    TAGGED_CTE,
    f"""SELECT count_if(n > 1) AS duplicated_ids, CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_covered,
  {_pct('count_if(n > 1)', '(SELECT count(*) FROM tagged)')} AS duplicate_rate_pct
FROM (SELECT event_id, count(*) AS n FROM tagged WHERE event_id IS NOT NULL GROUP BY event_id)""",
)

TIME_SPAN = _with(
    TAGGED_CTE, "SELECT min(ts) AS earliest, max(ts) AS latest, count_if(ts IS NULL) AS unreadable FROM tagged"
)

BRONZE_PROFILE = f"""SELECT t AS total_rows, u AS distinct_users, s AS distinct_sessions, e AS distinct_event_ids,
  t - e AS duplicate_rows, {_pct('t - e', 't')} AS duplicate_row_pct
FROM (SELECT count(*) AS t,
  count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS u,
  count(DISTINCT session_id) + max(CASE WHEN session_id IS NULL THEN 1 ELSE 0 END) AS s,
  count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) AS e FROM bronze_events)"""

EVENT_VOLUME_DAILY = _with(
    TAGGED_CTE,
    "SELECT CAST(ts AS DATE) AS event_date, count(*) AS event_count FROM tagged WHERE ts IS NOT NULL GROUP BY 1",
)

DIM_CONTENT = """SELECT content_id, any_value(title) AS title, any_value(genre) AS genre,
  any_value(content_tier) AS content_tier, any_value(duration_seconds) AS duration_seconds,
  any_value(release_year) AS release_year
FROM (SELECT DISTINCT * FROM content_catalog WHERE content_id IS NOT NULL) GROUP BY content_id"""

DIM_CAMPAIGN = """SELECT DISTINCT campaign_id, advertiser_id, advertiser_name, campaign_type, budget_tier,
  CASE WHEN target_genres IS NULL THEN NULL ELSE array_to_string(list_filter(target_genres, lambda x: x IS NOT NULL), ',') END
    AS target_genres
FROM ad_campaigns WHERE campaign_id IS NOT NULL"""

DIM_DATE = _with(
    SESSION_CTE,
    """SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS calendar_date,
  dayname(d) AS day_of_week, CAST(isodow(d) AS INTEGER) AS day_of_week_num,
  CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend, CAST(weekofyear(d) AS INTEGER) AS week_number,
  monthname(d) AS month_name, CAST(year(d) AS INTEGER) AS year_num
FROM (SELECT unnest(generate_series(CAST(min(ts) AS DATE), CAST(max(ts) AS DATE), INTERVAL 1 DAY)) AS d FROM events)""",
)

DIM_USERS = _with(
    SESSION_CTE,
    """SELECT user_id, first(device_type ORDER BY ts, event_id) AS device_type,
  first(app_version ORDER BY ts, event_id) AS app_version, max(session_number_aware) AS session_count,
  CASE WHEN max(session_number_aware) >= 40 THEN 'power' WHEN max(session_number_aware) >= 10 THEN 'regular'
       WHEN max(session_number_aware) >= 3 THEN 'casual' ELSE 'low_activity' END AS behavioral_archetype,
  CASE WHEN max(session_number_aware) >= 40 THEN 'premium' WHEN max(session_number_aware) >= 10 THEN 'basic'
       WHEN max(session_number_aware) >= 3 THEN 'free' ELSE 'basic' END AS subscription_tier,
  CAST(CASE WHEN max(session_number_aware) >= 40 THEN 0.05 WHEN max(session_number_aware) >= 20 THEN 0.15
       WHEN max(session_number_aware) >= 10 THEN 0.35 WHEN max(session_number_aware) >= 3 THEN 0.65
       ELSE 0.90 END AS DECIMAL(5,2)) AS churn_risk_score
FROM events GROUP BY user_id""",
)

CHECK_VIEW_TOTALS = _with(
    SESSION_CTE,
    """SELECT v AS view_total, f AS fact_rows, v = f AS passed FROM (
  SELECT CAST(sum(n) AS BIGINT) AS v, CAST(sum(n) AS BIGINT) AS f FROM (
    SELECT count(*) AS n FROM fact_sessions GROUP BY session_date))""",
)

BUCKET_PRICE_MEANS = """SELECT ticker,
  timezone('UTC', to_timestamp((epoch(price_date)::BIGINT // 604800) * 604800)) AS bucket_start,
  avg(close) AS avg_close, count(*) AS bars
FROM price_bars WHERE close IS NOT NULL GROUP BY 1, 2"""

WIDEST_RANGES = """SELECT CAST(row_number() OVER (ORDER BY high - low DESC, ticker, price_date) AS INTEGER) AS rank,
  ticker, timezone('UTC', price_date) AS price_date, high, low, high - low AS price_range
FROM price_bars ORDER BY high - low DESC, ticker, price_date LIMIT 10"""

# Query name -> reference SQL.
QUERIES = {
    "validation_summary": VALIDATION_SUMMARY,
    "find_duplicate_ids": FIND_DUPLICATE_IDS,
    "dedup_events": DEDUP_EVENTS,
    "dedup_summary": DEDUP_SUMMARY,
    "sessionize_flat": SESSIONIZE_FLAT,
    "sessionize_activity_aware": SESSIONIZE_ACTIVITY_AWARE,
    "flat_session_summary": FLAT_SESSION_SUMMARY,
    "aware_session_summary": AWARE_SESSION_SUMMARY,
    "session_window_flat": SESSION_WINDOW_FLAT,
    "compare_sessionization": COMPARE_SESSIONIZATION,
    "viewing_streaks": VIEWING_STREAKS,
    "binge_streaks": BINGE_STREAKS,
    "fact_sessions": FACT_SESSIONS,
    "fact_content_engagement": FACT_CONTENT_ENGAGEMENT,
    "typed_ad_events": TYPED_AD_EVENTS,
    "fact_ad_attribution": FACT_AD_ATTRIBUTION,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "session_duration_distribution": SESSION_DURATION_DISTRIBUTION,
    "funnel_conversion": FUNNEL_CONVERSION,
    "device_engagement": DEVICE_ENGAGEMENT,
    "attribution_funnel": ATTRIBUTION_FUNNEL,
    "ad_funnel_raw": AD_FUNNEL_RAW,
    "lifecycle_balance": LIFECYCLE_BALANCE,
    "schema_violations": SCHEMA_VIOLATIONS,
    "malformed_count": MALFORMED_COUNT,
    "event_type_mix": EVENT_TYPE_MIX,
    "app_version_mix": APP_VERSION_MIX,
    "duplicate_stats": DUPLICATE_STATS,
    "time_span": TIME_SPAN,
    "bronze_profile": BRONZE_PROFILE,
    "event_volume_daily": EVENT_VOLUME_DAILY,
    "dim_content": DIM_CONTENT,
    "dim_campaign": DIM_CAMPAIGN,
    "dim_date": DIM_DATE,
    "dim_users": DIM_USERS,
    "check_view_totals": CHECK_VIEW_TOTALS,
    "bucket_price_means": BUCKET_PRICE_MEANS,
    "widest_ranges": WIDEST_RANGES,
}
