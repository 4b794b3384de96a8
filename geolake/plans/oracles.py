"""Reference SQL stating what some jobs return, for checking them.

Each constant is plain SQL over the lake's tables registered as views under
their own names (DuckDB dialect). Rounding goes through DECIMAL so it is
half away from zero on the decimal text, like the jobs.
"""

# Ping count and centroid per intersection over coordinates rounded to 3 places.
INTERSECTION_HEATMAP_SQL = """
SELECT intersection_id, count(*) AS ping_count,
       CAST(sum(round(CAST(lat AS DECIMAL(18,7)), 3)) AS DOUBLE) / count(*) AS centroid_lat,
       CAST(sum(round(CAST(lon AS DECIMAL(18,7)), 3)) AS DOUBLE) / count(*) AS centroid_lon
FROM pings GROUP BY intersection_id
"""

# Count, sum and mean of speed per intersection.
SPEED_PER_INTERSECTION_SQL = """
SELECT intersection_id, count(*) AS row_count, count(speed_kmh) AS speed_count,
       sum(speed_kmh) AS speed_sum, avg(speed_kmh) AS speed_mean
FROM pings GROUP BY intersection_id
"""

# Every ping with coordinates rounded to 3 places.
ROUNDED_PINGS_SQL = """
SELECT ping_id, received_at, intersection_id,
       CAST(round(CAST(lat AS DECIMAL(18,7)), 3) AS DOUBLE) AS lat,
       CAST(round(CAST(lon AS DECIMAL(18,7)), 3) AS DOUBLE) AS lon
FROM pings
"""

# Pings and distinct devices per rounded (lat, lon) cell.
GRID_CELLS_SQL = """
SELECT CAST(round(CAST(lat AS DECIMAL(18,7)), 3) AS DOUBLE) AS lat,
       CAST(round(CAST(lon AS DECIMAL(18,7)), 3) AS DOUBLE) AS lon,
       count(*) AS ping_count, count(DISTINCT device_id) AS devices
FROM pings WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

# Ten busiest intersections per region of the intersection table.
TOP_INTERSECTIONS_SQL = """
SELECT region, CAST(top_rank AS INTEGER) AS top_rank, intersection_id, ping_count FROM (
  SELECT i.region, c.intersection_id, c.ping_count,
         row_number() OVER (PARTITION BY i.region ORDER BY c.ping_count DESC, c.intersection_id) AS top_rank
  FROM (SELECT intersection_id, count(*) AS ping_count FROM pings
        WHERE intersection_id IS NOT NULL GROUP BY 1) c
  JOIN intersections i USING (intersection_id))
WHERE top_rank <= 10
"""

# Intersections with more than five times the median ping count.
HOT_KEYS_SQL = """
WITH c AS (SELECT intersection_id, count(*) AS ping_count FROM pings
           WHERE intersection_id IS NOT NULL GROUP BY 1),
     m AS (SELECT median(ping_count) AS median_count FROM c),
     t AS (SELECT count(*) AS total FROM pings)
SELECT intersection_id, ping_count, CAST(median_count AS DOUBLE) AS median_count,
       ping_count / median_count AS ratio, ping_count / total AS share
FROM c, m, t WHERE ping_count > 5 * median_count
"""

# Pings joined to the intersection dimension.
ENRICHED_PINGS_SQL = """
SELECT p.ping_id, p.received_at, p.intersection_id, p.region, i.name AS ix_name,
       i.region AS ix_region, i.lat AS ix_lat, i.lon AS ix_lon, i.lanes, i.signal_type
FROM pings p JOIN intersections i ON p.intersection_id = i.intersection_id
"""

# One row per ping id: the earliest receipt, ties by the other columns (nulls first).
FIRST_RECEIPTS_SQL = """
SELECT ping_id, device_id, intersection_id, region, lat, lon, event_ts, received_at,
       speed_kmh, heading, source_key, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY ping_id) AS copies,
         row_number() OVER (PARTITION BY ping_id ORDER BY received_at NULLS FIRST,
           device_id NULLS FIRST, intersection_id NULLS FIRST, region NULLS FIRST,
           lat NULLS FIRST, lon NULLS FIRST, event_ts NULLS FIRST, speed_kmh NULLS FIRST,
           heading NULLS FIRST, source_key NULLS FIRST) AS rn
  FROM pings) WHERE rn = 1
"""

# Centroid distance of each intersection's usable pings from its surveyed position.
LOCATION_DRIFT_SQL = """
WITH c AS (
  SELECT intersection_id, count(*) AS pings,
         CAST(sum(round(CAST(lat AS DECIMAL(18,7)), 3)) AS DOUBLE) / count(*) AS centroid_lat,
         CAST(sum(round(CAST(lon AS DECIMAL(18,7)), 3)) AS DOUBLE) / count(*) AS centroid_lon
  FROM pings WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
  GROUP BY 1),
d AS (
  SELECT i.intersection_id, c.pings, c.centroid_lat, c.centroid_lon,
         2 * 6371008.8 * asin(sqrt(least(1.0, greatest(0.0,
           pow(sin(radians(c.centroid_lat - i.lat) / 2), 2)
           + cos(radians(i.lat)) * cos(radians(c.centroid_lat))
             * pow(sin(radians(c.centroid_lon - i.lon) / 2), 2))))) AS distance_m
  FROM intersections i JOIN c USING (intersection_id))
SELECT *, distance_m > 150 AS drifted FROM d
"""

# Audit-relevant events, one per event id.
AUDIT_TRAIL_SQL = """
SELECT DISTINCT event_id, event_ts, principal, principal_type, action, resource
FROM access_log
WHERE action IN ('vault:Decrypt', 'vault:GenerateDataKey', 'vault:PutKeyPolicy', 'auth:AssumeRole')
"""

# Security alerts, one row per event and alert kind.
SECURITY_ALERTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_ts, principal, principal_type, action, resource FROM access_log)
SELECT event_id, 'root_activity' AS alert, event_ts, principal, action FROM e WHERE principal_type = 'Root'
UNION ALL SELECT event_id, 'guardrail_edit', event_ts, principal, action FROM e
  WHERE action = 'org:UpdatePolicy' AND starts_with(resource, 'arn:cloud:org::policy/guardrail/')
UNION ALL SELECT event_id, 'key_policy_write', event_ts, principal, action FROM e
  WHERE action = 'vault:PutKeyPolicy'
UNION ALL SELECT event_id, 'key_deletion_or_disable', event_ts, principal, action FROM e
  WHERE action IN ('vault:ScheduleKeyDeletion', 'vault:DisableKey')
UNION ALL SELECT event_id, 'break_glass_assumed', event_ts, principal, action FROM e
  WHERE action = 'auth:AssumeRole' AND resource = 'arn:cloud:iam::731105942268:role/EmergencyAccess'
"""

# Archives announced more than once.
REPEATED_ANNOUNCEMENTS_SQL = """
SELECT bucket, key, count(*) AS notifications, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at,
       coalesce(list_sort(list_distinct(list(manifest_key) FILTER (WHERE manifest_key IS NOT NULL))), []) AS manifest_keys
FROM arrivals GROUP BY bucket, key HAVING count(*) >= 2
"""

# Manifest key of each notification, explicit or derived from the key.
MANIFEST_KEYS_SQL = """
SELECT arrival_id, key,
       coalesce(manifest_key,
         CASE WHEN regexp_matches(key, '\\.[^/]*$')
              THEN regexp_replace(key, '\\.[^./]*$', '.manifest.json')
              ELSE key || '.manifest.json' END) AS manifest_key,
       manifest_key IS NULL AS derived
FROM arrivals
"""

# MD5 and size of each archive body.
ARCHIVE_DIGESTS_SQL = """
SELECT bucket, key, md5(body) AS md5, CAST(octet_length(body) AS BIGINT) AS size_bytes FROM archives
"""

# Every announced or landed object with its size.
LANDED_OBJECTS_SQL = """
WITH a AS (SELECT DISTINCT bucket, key FROM arrivals),
     o AS (SELECT bucket, key, CAST(octet_length(body) AS BIGINT) AS size_bytes, last_modified FROM archives)
SELECT coalesce(a.bucket, o.bucket) AS bucket, coalesce(a.key, o.key) AS key,
       a.key IS NOT NULL AS announced, o.key IS NOT NULL AS found, o.size_bytes, o.last_modified
FROM a FULL OUTER JOIN o ON a.bucket = o.bucket AND a.key = o.key
"""

# Labels of succeeded key promotions.
PROMOTION_LABELS_SQL = """
SELECT seq, secret_id, version, event_ts,
       CASE WHEN prior_finish THEN 'repeat' WHEN prior_test THEN 'ok' ELSE 'promoted_unverified' END AS label
FROM (
  SELECT *,
    coalesce(bool_or(step = 'finish' AND status < 300) OVER w, false) AS prior_finish,
    coalesce(bool_or(step = 'test' AND status < 300) OVER w, false) AS prior_test
  FROM rotation_log
  WINDOW w AS (PARTITION BY secret_id, version ORDER BY event_ts, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE step = 'finish' AND status < 300
"""

# Promotions whose predecessor key was never revoked.
UNREVOKED_KEYS_SQL = """
WITH p AS (
  SELECT secret_id, version, event_ts AS promoted_at, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY secret_id, version ORDER BY event_ts, seq) AS rn
    FROM rotation_log WHERE step = 'finish' AND status < 300) WHERE rn = 1),
q AS (SELECT *, lag(version) OVER (PARTITION BY secret_id ORDER BY promoted_at, seq) AS predecessor_version FROM p),
r AS (SELECT DISTINCT secret_id, version FROM rotation_log
      WHERE step = 'revoke' AND (status < 300 OR status = 404))
SELECT q.secret_id, q.version, q.predecessor_version, q.promoted_at
FROM q WHERE predecessor_version IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM r WHERE r.secret_id = q.secret_id AND r.version = q.version)
"""

# Accepted event-time text: date, 'T' or one space, hh:mm:ss, an optional
# fraction, then optionally 'Z' or a +hh:mm / -hh:mm offset (none means UTC).
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-](\d{2}):(\d{2}))?$"

# Pings with the parsed UTC event time and coordinates rounded to 3 places.
# Clock fields out of range, impossible dates and offsets beyond 18 hours
# give a null time; fractions beyond microseconds are truncated.
PARSED_PINGS_CTE = f"""
m AS (SELECT *, regexp_extract(event_ts, '{EVENT_TIME_PATTERN}',
                               ['d', 'hh', 'mi', 'ss', 'fr', 'z', 'oh', 'om']) AS parts
      FROM pings),
parsed AS (
  SELECT * EXCLUDE (parts),
    CASE WHEN regexp_matches(event_ts, '{EVENT_TIME_PATTERN}')
          AND TRY_CAST(parts.hh AS INTEGER) <= 23 AND TRY_CAST(parts.mi AS INTEGER) <= 59
          AND TRY_CAST(parts.ss AS INTEGER) <= 59
          AND coalesce(TRY_CAST(parts.oh AS INTEGER), 0) * 60 + coalesce(TRY_CAST(parts.om AS INTEGER), 0) <= 1080
          AND coalesce(TRY_CAST(parts.om AS INTEGER), 0) <= 59
         THEN timezone('UTC', TRY_CAST(parts.d || 'T' || parts.hh || ':' || parts.mi || ':' || parts.ss
                || '.' || rpad(substr(parts.fr, 2, 6), 6, '0')
                || CASE WHEN parts.z IN ('', 'Z') THEN '+00:00' ELSE parts.z END AS TIMESTAMPTZ))
    END AS event_time,
    CAST(round(CAST(lat AS DECIMAL(18,7)), 3) AS DOUBLE) AS round_lat,
    CAST(round(CAST(lon AS DECIMAL(18,7)), 3) AS DOUBLE) AS round_lon,
    round(CAST(lat AS DECIMAL(18,7)), 3) AS dec_lat,
    round(CAST(lon AS DECIMAL(18,7)), 3) AS dec_lon
  FROM m)
"""

# Every ping with its parsed UTC event time, date and hour.
EVENT_TIME_PARTS_SQL = f"""
WITH {PARSED_PINGS_CTE}
SELECT ping_id, received_at, event_ts, event_time, CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour
FROM parsed
"""

# The curated rows: every ping, coordinates rounded, UTC event date and hour.
CURATED_ROWS_SQL = f"""
WITH {PARSED_PINGS_CTE}
SELECT ping_id, device_id, intersection_id, region, round_lat AS lat, round_lon AS lon, event_ts,
       received_at, speed_kmh, heading, source_key, CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour
FROM parsed
"""

# Curated rows as placed for writing (the columns the layout step keeps).
SPREAD_ROWS_SQL = f"""
SELECT ping_id, intersection_id, region, lat, lon, received_at, event_date, event_hour
FROM ({CURATED_ROWS_SQL})
"""

# Curated rows as clustered by location.
CLUSTERED_ROWS_SQL = f"""
SELECT ping_id, region, lat, lon, event_date, event_hour FROM ({CURATED_ROWS_SQL})
"""

# Curated rows as compacted.
COMPACTED_ROWS_SQL = f"""
SELECT ping_id, region, lat, lon, received_at, event_date, event_hour FROM ({CURATED_ROWS_SQL})
"""

# Curated rows inside the box lat 41.400..41.460, lon -80.300..-80.200 and
# the event-time window [2026-03-10, 2026-03-11) UTC.
BBOX_WINDOW_SQL = f"""
WITH {PARSED_PINGS_CTE}
SELECT ping_id, received_at, intersection_id, round_lat AS lat, round_lon AS lon,
       CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS INTEGER) AS event_hour
FROM parsed
WHERE round_lat BETWEEN 41.400 AND 41.460 AND round_lon BETWEEN -80.300 AND -80.200
  AND event_time >= TIMESTAMP '2026-03-10 00:00:00' AND event_time < TIMESTAMP '2026-03-11 00:00:00'
"""

# Rows, distinct intersections and the hottest intersection's rows per
# curated partition directory.
CURATED_PARTITIONS_SQL = f"""
WITH per_ix AS (
  SELECT region, event_date, event_hour, intersection_id, count(*) AS n
  FROM ({CURATED_ROWS_SQL}) GROUP BY ALL)
SELECT region, event_date, event_hour, CAST(sum(n) AS BIGINT) AS row_count,
       count(intersection_id) AS intersections, max(n) AS top_rows
FROM per_ix GROUP BY ALL
"""

# Lateness of receipt per cleaned region and UTC event day.
LATE_PINGS_SQL = f"""
WITH {PARSED_PINGS_CTE},
late AS (SELECT lower(trim(region)) AS region, CAST(event_time AS DATE) AS event_date,
                (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lateness
         FROM parsed WHERE event_time IS NOT NULL)
SELECT region, event_date, count(*) AS pings, count(*) FILTER (WHERE lateness > 3600) AS late,
       CAST(floor(max(lateness)) AS BIGINT) AS max_lateness_s,
       count(*) FILTER (WHERE lateness > 3600) / count(*) AS late_share
FROM late GROUP BY ALL
"""

# Pings, distinct devices and rounded centroid per intersection and UTC hour.
HOURLY_COUNTS_SQL = f"""
WITH {PARSED_PINGS_CTE}
SELECT intersection_id, CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour, count(*) AS ping_count,
       count(DISTINCT device_id) AS devices,
       CAST(avg(dec_lat) AS DOUBLE) AS centroid_lat, CAST(avg(dec_lon) AS DOUBLE) AS centroid_lon
FROM parsed WHERE event_time IS NOT NULL GROUP BY ALL
"""

# Volume and quality per cleaned region and UTC event day.
REGION_DAYS_SQL = f"""
WITH {PARSED_PINGS_CTE}
SELECT lower(trim(region)) AS region, CAST(event_time AS DATE) AS event_date, count(*) AS pings,
       count(DISTINCT ping_id) AS distinct_pings, count(DISTINCT device_id) AS devices,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_coordinates,
       count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_positions,
       avg(speed_kmh) AS mean_speed
FROM parsed GROUP BY ALL
"""

# Defect counts per source archive.
SOURCE_DEFECTS_SQL = f"""
WITH {PARSED_PINGS_CTE}
SELECT source_key, count(*) AS pings, count(*) - count(DISTINCT ping_id) AS duplicate_rows,
       count(*) FILTER (WHERE event_ts IS NULL) AS null_event_ts,
       count(*) FILTER (WHERE event_ts IS NOT NULL AND event_time IS NULL) AS bad_event_ts,
       count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_coordinates,
       count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_positions,
       count(*) FILTER (WHERE speed_kmh < 0) AS negative_speeds,
       count(*) FILTER (WHERE intersection_id IS NULL) AS null_intersections
FROM parsed GROUP BY ALL
"""

# Activity per device and UTC event day.
DEVICE_DAYS_SQL = f"""
WITH {PARSED_PINGS_CTE}
SELECT device_id, CAST(event_time AS DATE) AS event_date, count(DISTINCT ping_id) AS pings,
       min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT intersection_id) AS intersections, max(speed_kmh) AS max_speed
FROM parsed WHERE event_time IS NOT NULL GROUP BY ALL
"""

# Heatmap totals after merging one batch per UTC receipt date.
CUMULATIVE_HEATMAP_SQL = f"""
WITH {PARSED_PINGS_CTE}
SELECT intersection_id, count(*) AS ping_count,
       CAST(sum(dec_lat) AS DOUBLE) AS sum_lat, CAST(sum(dec_lon) AS DOUBLE) AS sum_lon,
       CAST(sum(dec_lat) AS DOUBLE) / count(*) AS centroid_lat,
       CAST(sum(dec_lon) AS DOUBLE) / count(*) AS centroid_lon,
       count(DISTINCT CAST(timezone('UTC', received_at) AS DATE)) AS batches,
       max(CAST(timezone('UTC', received_at) AS DATE)) AS last_batch
FROM parsed GROUP BY ALL
"""

# Rotation health per secret: latest promotion, promotion count and faults.
ROTATION_STATUS_SQL = f"""
WITH p AS (
  SELECT secret_id, version, event_ts AS promoted_at, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY secret_id, version ORDER BY event_ts, seq) AS rn
    FROM rotation_log WHERE step = 'finish' AND status < 300) WHERE rn = 1),
cur AS (
  SELECT secret_id, version AS current_version, promoted_at, promotions FROM (
    SELECT *, row_number() OVER (PARTITION BY secret_id ORDER BY promoted_at DESC, seq DESC) AS rn,
           count(*) OVER (PARTITION BY secret_id) AS promotions
    FROM p) WHERE rn = 1),
labels AS (
  SELECT secret_id, count(*) FILTER (WHERE label = 'promoted_unverified') AS unverified,
         count(*) FILTER (WHERE label = 'repeat') AS repeats
  FROM ({PROMOTION_LABELS_SQL}) GROUP BY secret_id),
unrev AS (SELECT secret_id, count(*) AS unrevoked FROM ({UNREVOKED_KEYS_SQL}) GROUP BY secret_id),
s AS (
  SELECT secret_id, count(*) FILTER (WHERE step = 'test' AND status >= 300) AS failed_tests
  FROM rotation_log GROUP BY secret_id)
SELECT s.secret_id, cur.current_version, cur.promoted_at, coalesce(cur.promotions, 0) AS promotions,
       s.failed_tests, coalesce(labels.unverified, 0) AS unverified,
       coalesce(labels.repeats, 0) AS repeats, coalesce(unrev.unrevoked, 0) AS unrevoked
FROM s LEFT JOIN cur USING (secret_id) LEFT JOIN labels USING (secret_id)
     LEFT JOIN unrev USING (secret_id)
"""

# Key decrypts by emergency sessions within 900 seconds after each
# assumption of the emergency-access role (one row per assumption).
EMERGENCY_DECRYPTS_SQL = """
WITH e AS (
  SELECT event_id, any_value(event_ts) AS event_ts, any_value(principal) AS principal,
         any_value(action) AS action, any_value(resource) AS resource,
         any_value(context) AS context
  FROM access_log GROUP BY event_id),
a AS (SELECT event_id, event_ts, principal FROM e
      WHERE action = 'auth:AssumeRole' AND resource = 'arn:cloud:iam::731105942268:role/EmergencyAccess'),
d AS (SELECT event_ts,
             coalesce(lower(context['mfa_present']) = 'true'
                      AND TRY_CAST(context['mfa_age'] AS DOUBLE) < 900, false) AS fresh
      FROM e WHERE action = 'vault:Decrypt'
        AND starts_with(principal, 'arn:cloud:sts::731105942268:assumed-role/EmergencyAccess/'))
SELECT a.event_id, a.event_ts, a.principal, count(d.event_ts) AS decrypts,
       count(d.event_ts) FILTER (WHERE d.fresh) AS with_fresh_mfa
FROM a LEFT JOIN d ON d.event_ts >= a.event_ts AND d.event_ts <= a.event_ts + INTERVAL 900 SECOND
GROUP BY ALL
"""

# Copy source 'bucket/key' per announced object, the key percent-encoded
# byte by byte except for unreserved characters and '/'.
COPY_SOURCES_SQL = """
SELECT DISTINCT bucket, key, bucket || '/' || replace(url_encode(key), '%2F', '/') AS copy_source
FROM arrivals
"""

# Each announced archive with its resolved manifest key (the latest
# notification's, ties by larger arrival_id, derived from the key when that
# one gives none) and whether the manifest and the archive exist.
PAIRED_MANIFESTS_SQL = """
WITH l AS (
  SELECT bucket, key, manifest_key, count(*) OVER (PARTITION BY bucket, key) AS notifications,
         row_number() OVER (PARTITION BY bucket, key ORDER BY arrived_at DESC, arrival_id DESC) AS rn
  FROM arrivals),
r AS (
  SELECT bucket, key, notifications,
         coalesce(manifest_key,
           CASE WHEN regexp_matches(key, '\\.[^/]*$')
                THEN regexp_replace(key, '\\.[^./]*$', '.manifest.json')
                ELSE key || '.manifest.json' END) AS manifest_key
  FROM l WHERE rn = 1)
SELECT r.bucket, r.key, r.manifest_key,
       EXISTS (SELECT 1 FROM manifests m
               WHERE m.bucket = r.bucket AND m.manifest_key = r.manifest_key) AS manifest_found,
       EXISTS (SELECT 1 FROM archives a WHERE a.bucket = r.bucket AND a.key = r.key) AS archive_found,
       r.notifications
FROM r
"""

# Every ping with the nearest surveyed intersection within 150 m, found by comparing it with all of them.
NEAREST_INTERSECTIONS_SQL = """
WITH spots AS (SELECT DISTINCT lat, lon FROM pings WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
     pairs AS (SELECT s.lat, s.lon, i.intersection_id,
                 2 * 6371008.8 * asin(sqrt(least(1, pow(sin(radians(i.lat - s.lat) / 2), 2)
                   + cos(radians(s.lat)) * cos(radians(i.lat)) * pow(sin(radians(i.lon - s.lon) / 2), 2)))) AS m
               FROM spots s, intersections i WHERE i.lat BETWEEN -90 AND 90 AND i.lon BETWEEN -180 AND 180),
     nearest AS (SELECT lat, lon, arg_min(intersection_id, (m, intersection_id)) AS nearest_id FROM pairs WHERE m <= 150 GROUP BY ALL)
SELECT p.ping_id, p.received_at, p.intersection_id, n.nearest_id, coalesce(i.intersection_id, n.nearest_id) AS resolved_id
FROM pings p LEFT JOIN nearest n ON n.lat = p.lat AND n.lon = p.lon LEFT JOIN intersections i ON i.intersection_id = p.intersection_id
"""

# Moves of devices between intersections within half an hour, each ping once.
INTERSECTION_FLOWS_SQL = """
WITH kept AS (SELECT DISTINCT ON (ping_id) * FROM pings ORDER BY ping_id, received_at, device_id NULLS FIRST,
                intersection_id NULLS FIRST, region NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, event_ts NULLS FIRST),
     timed AS (SELECT ping_id, device_id, intersection_id, TRY_CAST(CASE WHEN regexp_full_match(event_ts,
                 '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?') THEN event_ts END AS TIMESTAMPTZ) AS t FROM kept),
     pairs AS (SELECT device_id, intersection_id AS from_id, lead(intersection_id) OVER w AS to_id, epoch_us(lead(t) OVER w) - epoch_us(t) AS took
               FROM timed WHERE intersection_id IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY device_id ORDER BY t, ping_id))
SELECT from_id, to_id, count(*) AS moves, count(DISTINCT device_id) AS devices, median(took) / 1000000 AS median_s
FROM pairs WHERE from_id <> to_id AND took <= 1800000000 GROUP BY ALL
"""


def _coarser_cells(decimals: int) -> str:
    """The cells at so many decimals, made from the rows that finer cells left over."""
    rows = f"SELECT lat, lon, device_id FROM cell{decimals + 1} WHERE devices < 5" if decimals < 3 else \
        "SELECT CAST(lat AS DECIMAL(18,7)) AS lat, CAST(lon AS DECIMAL(18,7)) AS lon, device_id FROM pings WHERE isfinite(lat) AND isfinite(lon)"
    return f"""row{decimals} AS (SELECT round(lat, {decimals}) AS lat, round(lon, {decimals}) AS lon, device_id FROM ({rows})),
     cell{decimals} AS (SELECT r.*, n.devices, n.ping_count FROM row{decimals} r JOIN (SELECT lat, lon, count(DISTINCT device_id) AS devices,
                   count(*) AS ping_count FROM row{decimals} GROUP BY ALL) n USING (lat, lon))"""


# Ping counts per cell with five devices or more, sparse cells merged into coarser ones.
PUBLISHED_CELLS_SQL = "WITH " + ",\n     ".join(_coarser_cells(d) for d in (3, 2, 1, 0)) + "\n" + " UNION ALL\n".join(
    f"SELECT DISTINCT CAST({d} AS INTEGER) AS decimals, CAST(lat AS DOUBLE) AS lat, CAST(lon AS DOUBLE) AS lon, ping_count, devices FROM cell{d} WHERE devices >= 5"
    for d in (3, 2, 1, 0))

# Sightings of each device at a rounded position and hour, and how many devices share them.
LONE_SIGHTINGS_SQL = """
WITH parsed AS (SELECT *, TRY_CAST(CASE WHEN regexp_full_match(event_ts,
                  '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?') THEN event_ts END AS TIMESTAMPTZ) AS t FROM pings),
     seen AS (SELECT DISTINCT device_id, round(CAST(lat AS DECIMAL(18,7)), 3) AS lat, round(CAST(lon AS DECIMAL(18,7)), 3) AS lon,
                date_trunc('hour', t) AS h FROM parsed WHERE t IS NOT NULL AND isfinite(lat) AND isfinite(lon)),
     crowded AS (SELECT device_id, count(*) OVER (PARTITION BY lat, lon, h) AS crowd FROM seen)
SELECT device_id, count(*) AS sightings, count(*) FILTER (WHERE crowd = 1) AS lone_sightings, min(crowd) AS smallest_crowd
FROM crowded GROUP BY device_id
"""

# Runs of hours in which an intersection has less than half its usual speed.
SLOW_HOURS_SQL = """
WITH kept AS (SELECT DISTINCT ON (ping_id) * FROM pings ORDER BY ping_id, received_at, device_id NULLS FIRST,
                intersection_id NULLS FIRST, region NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, event_ts NULLS FIRST, speed_kmh NULLS FIRST),
     timed AS (SELECT *, date_trunc('hour', TRY_CAST(CASE WHEN regexp_full_match(event_ts,
                 '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?') THEN event_ts END AS TIMESTAMPTZ)) AS h FROM kept),
     hours AS (SELECT intersection_id, h, count(*) AS n, avg(speed_kmh) AS speed, sum(speed_kmh) AS total FROM timed
               WHERE intersection_id IS NOT NULL AND h IS NOT NULL AND speed_kmh >= 0 AND isfinite(speed_kmh)
               GROUP BY ALL HAVING count(DISTINCT device_id) >= 3),
     slow AS (SELECT * FROM (SELECT *, median(speed) OVER (PARTITION BY intersection_id, hour(h)) AS usual FROM hours)
              WHERE speed < usual / 2 - 0.000001),
     runs AS (SELECT *, h - to_hours(row_number() OVER (PARTITION BY intersection_id ORDER BY h)) AS run FROM slow)
SELECT intersection_id, min(h) AS started_at, count(*) AS hours, CAST(sum(n) AS BIGINT) AS pings, sum(total) / sum(n) AS mean_speed
FROM runs GROUP BY intersection_id, run
"""
