"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the tables registered as views under
their own names (frame_messages, image_frames, cameras, face_patches).  The
test suite runs them with DuckDB and compares their rows with the Spark jobs'
rows; they are written independently of the Spark code, from the definitions.
"""

# Every distinct record with its typed envelope fields and first reject reason.
CHECKED_RECORDS_CTE = r"""
m AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
         timezone('UTC', any_value("timestamp")) AS record_ts
  FROM frame_messages GROUP BY topic, "partition", "offset"
),
t AS (
  SELECT *, CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS camera_id,
         CASE WHEN value IS NULL OR octet_length(value) = 0 THEN NULL
              ELSE try(decode(value)) END AS txt
  FROM m
),
j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT'
                 ELSE false END AS is_obj
  FROM t
),
k AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(txt, '$.timestamp') END AS k_ts,
    CASE WHEN is_obj THEN json_type(txt, '$.rows') END AS k_rows,
    CASE WHEN is_obj THEN json_type(txt, '$.cols') END AS k_cols,
    CASE WHEN is_obj THEN json_type(txt, '$.type') END AS k_type,
    CASE WHEN is_obj THEN json_type(txt, '$.data') END AS k_data
  FROM j
),
f AS (
  SELECT *,
    CASE WHEN k_ts = 'VARCHAR'
              AND regexp_full_match(json_extract_string(txt, '$.timestamp'),
                    '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?')
         THEN try_cast(json_extract_string(txt, '$.timestamp') AS TIMESTAMP) END AS frame_ts,
    CASE WHEN k_rows IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(txt, '$.rows') AS INTEGER) END AS rows,
    CASE WHEN k_cols IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(txt, '$.cols') AS INTEGER) END AS cols,
    CASE WHEN k_type IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract_string(txt, '$.type') AS INTEGER) END AS type,
    CASE WHEN k_data = 'VARCHAR' THEN json_extract_string(txt, '$.data') END AS data
  FROM k
),
g AS (
  SELECT *,
    CASE type WHEN 0 THEN 1 WHEN 16 THEN 3 WHEN 24 THEN 4 END AS channels,
    data IS NOT NULL AND regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}')
      AND CASE WHEN data LIKE '%=' THEN length(data) % 4 = 0 ELSE length(data) % 4 <> 1 END AS b64_ok
  FROM f
),
checked AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty_message'
      WHEN NOT is_obj THEN 'malformed_json'
      WHEN (k_ts IS NOT NULL AND k_ts <> 'NULL' AND frame_ts IS NULL)
        OR (k_rows IS NOT NULL AND k_rows <> 'NULL' AND rows IS NULL)
        OR (k_cols IS NOT NULL AND k_cols <> 'NULL' AND cols IS NULL)
        OR (k_type IS NOT NULL AND k_type <> 'NULL' AND type IS NULL)
        OR (k_data IS NOT NULL AND k_data <> 'NULL' AND data IS NULL) THEN 'malformed_json'
      WHEN coalesce(k_ts, 'NULL') = 'NULL' OR coalesce(k_rows, 'NULL') = 'NULL'
        OR coalesce(k_cols, 'NULL') = 'NULL' OR coalesce(k_type, 'NULL') = 'NULL'
        OR coalesce(k_data, 'NULL') = 'NULL' THEN 'missing_field'
      WHEN rows <= 0 OR cols <= 0 THEN 'bad_dimensions'
      WHEN channels IS NULL THEN 'unsupported_type'
      WHEN NOT b64_ok THEN 'bad_base64'
      WHEN octet_length(from_base64(data || repeat('=', (4 - length(data) % 4) % 4)))
           <> CAST(rows AS HUGEINT) * cols * channels THEN 'size_mismatch'
    END AS reason
  FROM g
),
valid AS (
  SELECT camera_id, "partition", "offset", frame_ts, rows, cols, type, channels, record_ts,
         from_base64(data || repeat('=', (4 - length(data) % 4) % 4)) AS pixels
  FROM checked WHERE reason IS NULL
)
"""

FRAME_REJECTS_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT camera_id, "partition", "offset", reason FROM checked WHERE reason IS NOT NULL"""

FRAME_DECODE_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT camera_id, "partition", "offset", frame_ts, rows, cols, type, pixels FROM valid"""

FRAME_METADATA_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT camera_id, "partition", "offset", frame_ts, rows, cols, type, channels,
       CAST(rows AS BIGINT) * cols * channels AS n_bytes FROM valid"""

REJECT_SUMMARY_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT camera_id, reason, count(*) AS n_rejects, min("offset") AS first_offset,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM checked WHERE reason IS NOT NULL GROUP BY camera_id, reason"""

TOPIC_PARTITION_STATS_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       count(*) FILTER (WHERE key IS NULL) AS null_keys, min(record_ts) AS min_record_ts,
       max(record_ts) AS max_record_ts
FROM m GROUP BY topic, "partition\""""

CAMERA_CLOCK_SKEW_SQL = f"""WITH {CHECKED_RECORDS_CTE},
d AS (SELECT camera_id, (epoch_us(record_ts) - epoch_us(frame_ts)) // 1000 AS d
      FROM valid WHERE camera_id IS NOT NULL)
SELECT camera_id, count(*) AS frames, min(d) AS min_delay_ms, max(d) AS max_delay_ms,
       count(*) FILTER (WHERE d < 0) AS ahead
FROM d GROUP BY camera_id"""

PAYLOAD_VOLUME_DAILY_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT camera_id, CAST(record_ts AS DATE) AS day, count(*) AS records,
       coalesce(sum(octet_length(value)), 0) AS value_bytes,
       coalesce(sum(CAST(rows AS BIGINT) * cols * channels) FILTER (WHERE reason IS NULL), 0) AS pixel_bytes,
       coalesce(max(octet_length(value)), 0) AS max_value_bytes
FROM checked GROUP BY camera_id, CAST(record_ts AS DATE)"""

UNKNOWN_CAMERA_MESSAGES_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT camera_id AS key_text, count(*) AS n_records,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM checked
WHERE camera_id IS NULL OR camera_id NOT IN (SELECT camera_id FROM cameras)
GROUP BY camera_id"""

FRAMES_OFF_SPEC_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT v.camera_id, "partition", "offset", frame_ts, rows, cols, type,
       c.height AS expected_rows, c.width AS expected_cols, c.pixel_type AS expected_type
FROM valid v JOIN cameras c ON v.camera_id = c.camera_id
WHERE rows <> c.height OR cols <> c.width OR type <> c.pixel_type"""

SNAPSHOT_NAME_COLLISIONS_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT camera_id, 'WebCam-' || CAST(epoch_ms(frame_ts) AS VARCHAR) || '.png' AS snapshot_name,
       count(*) AS n_frames, list_sort(list("offset")) AS offsets
FROM valid GROUP BY camera_id, snapshot_name HAVING count(*) >= 2"""

CAMERA_DAILY_HEALTH_COUNTS_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT camera_id, CAST(record_ts AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL
                        AND epoch_us(record_ts) - epoch_us(frame_ts) > 60000000) AS late
FROM checked GROUP BY camera_id, CAST(record_ts AS DATE)"""

PATCH_LABEL_CONFLICTS_SQL = """
SELECT min(patch_id) AS first_patch_id, count(*) AS n_patches,
       count(*) FILTER (WHERE label = 1) AS n_face, count(*) FILTER (WHERE label = 0) AS n_not_face,
       count(*) FILTER (WHERE label IS NULL) AS n_unlabelled
FROM face_patches GROUP BY width, height, pixels
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0"""

DUPLICATE_IMAGES_SQL = """
SELECT min(origin) AS first_origin, count(*) AS n_copies, list_sort(list(origin)) AS origins
FROM image_frames WHERE height > 0 GROUP BY height, width, mode, data HAVING count(*) >= 2"""

ARCHIVE_TOPIC_RECONCILE_SQL = f"""WITH {CHECKED_RECORDS_CTE},
tp AS (SELECT camera_id, epoch_ms(frame_ts) AS epoch_ms, count(*) AS n FROM valid
       WHERE camera_id IS NOT NULL GROUP BY ALL),
ar AS (SELECT regexp_extract(origin, 'snapshots/([^/]+)', 1) AS camera_id,
              CAST(regexp_extract(origin, 'WebCam-(-?[0-9]+)[^/]*$', 1) AS BIGINT) AS epoch_ms,
              count(*) AS n
       FROM image_frames WHERE height > 0 GROUP BY ALL)
SELECT coalesce(tp.camera_id, ar.camera_id) AS camera_id, coalesce(tp.epoch_ms, ar.epoch_ms) AS epoch_ms,
       coalesce(tp.n, 0) AS in_topic, coalesce(ar.n, 0) AS in_archive
FROM tp FULL OUTER JOIN ar ON tp.camera_id = ar.camera_id AND tp.epoch_ms = ar.epoch_ms
WHERE coalesce(tp.n, 0) <> coalesce(ar.n, 0)"""

TOPIC_INSPECT_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key_text,
       CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value_text
FROM frame_messages"""

ENVELOPE_DECODE_SQL = f"""WITH {CHECKED_RECORDS_CTE}
SELECT "partition", "offset",
       CASE WHEN is_obj THEN frame_ts END AS timestamp,
       CASE WHEN is_obj THEN rows END AS rows, CASE WHEN is_obj THEN cols END AS cols,
       CASE WHEN is_obj THEN type END AS type, CASE WHEN is_obj THEN data END AS data
FROM checked WHERE value IS NOT NULL"""
