"""The reports restated as SQL over the same tables, for checking them.

Each constant is a DuckDB query over views named after the tables
(``chat_messages``, ``feed_frames``, ``model_verdicts``, ``stop_list``,
``corpus_rows``).  The tests run both and compare the results as multisets.
Reports whose output is not fully determined by their input (wall-clock
times, estimates, free grouping) have no SQL here.
"""

from __future__ import annotations

# Shared building blocks, composed into the queries below.
_FILE_ROWS = """
file_rows AS (
  SELECT c.type, c.id, c.text, c."user", c.is_hateful, c.source_file
  FROM chat_messages c
  JOIN (SELECT source_file, min(arrived_at) AS first_at FROM chat_messages GROUP BY source_file) f
    ON c.source_file = f.source_file AND c.arrived_at = f.first_at)"""

_FEED_DECODED = """
feed_decoded AS (
  SELECT frame_id, received_at,
         json_extract_string(value, '$.type') AS type,
         json_extract_string(value, '$.id') AS id,
         json_extract_string(value, '$.text') AS text,
         json_extract_string(value, '$.user') AS "user",
         CAST(json_extract(value, '$.is_hateful') AS INTEGER) AS is_hateful
  FROM feed_frames
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND coalesce(json_type(value, '$.is_hateful') IN ('UBIGINT', 'BIGINT', 'NULL'), true))"""

_FEED_ROWS = """
feed_rows AS (SELECT * FROM feed_decoded WHERE type = 'inbound')"""

_MESSAGES = """
messages AS (
  SELECT type, id, text, "user", is_hateful, 'file' AS source FROM file_rows
  UNION ALL
  SELECT type, id, text, "user", is_hateful, 'feed' AS source FROM feed_rows)"""

_VERDICTS = """
verdicts AS (
  SELECT id,
         max(CASE WHEN reply_status = 200 AND is_hateful = 1 THEN 1 ELSE 0 END) AS verdict,
         count(*) AS n_replies,
         NOT bool_or(reply_status = 200) AS fallback
  FROM model_verdicts GROUP BY id)"""

_LABELLED = """
labelled AS (
  SELECT m.type, m.id, m.text, m."user", coalesce(v.verdict, m.is_hateful) AS is_hateful, m.source,
         m.is_hateful AS incoming_is_hateful, v.verdict AS detected_is_hateful, v.fallback
  FROM messages m LEFT JOIN verdicts v ON m.id = v.id AND m.text IS NOT NULL)"""

_USER_STATS = """
user_stats AS (
  SELECT "user", count(*) FILTER (WHERE is_hateful = 1) AS hateful_count, count(id) AS total_count
  FROM labelled GROUP BY "user")"""

_SPACE = r"[ \t\n\v\f\r]"


def _words(source: str, keep: str = "id") -> str:
    return f"""
SELECT {keep}, unnest(w) AS word, generate_subscripts(w, 1) AS position FROM (
  SELECT {keep}, CASE WHEN text IS NULL OR regexp_full_match(text, '{_SPACE}+') THEN []::VARCHAR[]
         ELSE regexp_split_to_array(regexp_replace(text, '{_SPACE}+$', ''), '{_SPACE}+') END AS w
  FROM {source})"""


_STOP = "lower(word) NOT IN (SELECT lower(word) FROM stop_list)"


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_BASE = _with(_FILE_ROWS, _FEED_DECODED, _FEED_ROWS, _MESSAGES, _VERDICTS, _LABELLED)
_STATS = _with(_FILE_ROWS, _FEED_DECODED, _FEED_ROWS, _MESSAGES, _VERDICTS, _LABELLED, _USER_STATS)

MESSAGE_FILE_ROWS_SQL = _with(_FILE_ROWS) + "\nSELECT * FROM file_rows"

DECODED_FEED_FRAMES_SQL = _with(_FEED_DECODED) + "\nSELECT * FROM feed_decoded"

INBOUND_FEED_MESSAGES_SQL = (_with(_FEED_DECODED, _FEED_ROWS)
                             + "\nSELECT frame_id, type, id, text, \"user\", is_hateful FROM feed_rows")

FEED_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT frame_id, received_at, value,
         CASE WHEN NOT json_valid(value) THEN 'not_json'
              WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
              WHEN coalesce(json_type(j, '$.is_hateful') IN ('UBIGINT', 'BIGINT', 'NULL'), true) THEN NULL
              ELSE 'bad_label' END AS reason
  FROM (SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM feed_frames))
WHERE reason IS NOT NULL"""

UNION_MESSAGE_SOURCES_SQL = _with(_FILE_ROWS, _FEED_DECODED, _FEED_ROWS, _MESSAGES) + "\nSELECT * FROM messages"

CLEAN_MESSAGE_TEXT_SQL = r"""
SELECT id, text,
       replace(regexp_replace(text, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]', '', 'g'), chr(160), ' ') AS clean_text
FROM chat_messages"""

ATTACH_VERDICTS_SQL = _with(_FILE_ROWS, _VERDICTS) + """
SELECT f.type, f.id, f.text, f."user", f.is_hateful, v.verdict AS detected_is_hateful
FROM file_rows f LEFT JOIN verdicts v ON f.id = v.id AND f.text IS NOT NULL"""

LABELLED_MESSAGES_SQL = _BASE + """
SELECT type, id, text, "user", is_hateful, source, incoming_is_hateful, detected_is_hateful FROM labelled"""

LABELS_KEEP_ON_ERROR_SQL = _with(_FILE_ROWS, _FEED_DECODED, _FEED_ROWS, _MESSAGES) + """,
ok_verdicts AS (
  SELECT id, max(CASE WHEN is_hateful = 1 THEN 1 ELSE 0 END) AS verdict
  FROM model_verdicts WHERE reply_status = 200 GROUP BY id)
SELECT m.id, m."user", m.source, m.is_hateful AS incoming_is_hateful, v.verdict AS detected_is_hateful,
       coalesce(v.verdict, m.is_hateful) AS is_hateful
FROM messages m LEFT JOIN ok_verdicts v ON m.id = v.id AND m.text IS NOT NULL"""

HATEFUL_MESSAGES_SQL = _BASE + "\nSELECT id, text, \"user\", source FROM labelled WHERE is_hateful = 1"

MESSAGE_STORE_SQL = _BASE + "\nSELECT id, is_hateful, text, \"user\" FROM labelled"

TOKENIZE_MESSAGES_SQL = _with(_FILE_ROWS) + "\nSELECT id, position, word FROM (" + _words("file_rows") + ")"

DROP_STOP_WORDS_SQL = (_with(_FILE_ROWS) + "\nSELECT id, position, word FROM (" + _words("file_rows")
                       + ") WHERE " + _STOP)

WORD_COUNTS_SQL = (_with(_FILE_ROWS, _FEED_DECODED, _FEED_ROWS, _MESSAGES)
                   + "\nSELECT word, count(*) AS count FROM (" + _words("messages") + ") WHERE "
                   + _STOP + " GROUP BY word")

HATEFUL_WORD_COUNTS_SQL = (_BASE + "\nSELECT word, count(*) AS count FROM ("
                           + _words("(SELECT * FROM labelled WHERE is_hateful = 1)") + ") WHERE "
                           + _STOP + " GROUP BY word")

STOP_WORD_USAGE_SQL = (_with(_FILE_ROWS, _FEED_DECODED, _FEED_ROWS, _MESSAGES) + """,
words AS (""" + _words("messages") + """),
listed AS (SELECT DISTINCT lower(word) AS word FROM stop_list)
SELECT l.word, count(w.word) AS removed
FROM listed l LEFT JOIN words w ON lower(w.word) = l.word GROUP BY l.word""")

USER_STATS_SQL = _STATS + "\nSELECT * FROM user_stats"

MERGE_USER_STATS_SQL = USER_STATS_SQL

MERGE_WORD_COUNTS_SQL = WORD_COUNTS_SQL

BATCH_COUNTS_SQL = _BASE + """
SELECT count(*) AS batch_size, count(*) FILTER (WHERE is_hateful = 1) AS hateful_batch_size FROM labelled"""

MESSAGE_TOTALS_SQL = _STATS + """
SELECT coalesce(sum(hateful_count), 0) AS total_hateful,
       coalesce(sum(total_count), 0) - coalesce(sum(hateful_count), 0) AS total_regular,
       coalesce(sum(total_count), 0) AS total_messages
FROM user_stats"""

HATE_RATIO_SQL = _STATS + """
SELECT CASE WHEN sum(total_count) > 0 THEN sum(hateful_count)::DOUBLE / sum(total_count) END AS ratio
FROM user_stats"""

TOP_HATEFUL_USERS_SQL = _STATS + """
SELECT row_number() OVER (ORDER BY hateful_count DESC, "user" ASC NULLS LAST)::INTEGER AS rank,
       "user", hateful_count, total_count
FROM user_stats ORDER BY hateful_count DESC, "user" ASC NULLS LAST LIMIT 5"""

TOP_ACTIVE_USERS_SQL = _STATS + """
SELECT row_number() OVER (ORDER BY total_count DESC, "user" ASC NULLS LAST)::INTEGER AS rank,
       "user", total_count
FROM user_stats ORDER BY total_count DESC, "user" ASC NULLS LAST LIMIT 5"""

TOP_WORDS_SQL = ("WITH counts AS (" + WORD_COUNTS_SQL + """)
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count
FROM counts ORDER BY count DESC, word ASC LIMIT 10""")

SNAPSHOT_TIME_TEXT_SQL = """
SELECT frame_id, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS rendered
FROM feed_frames"""

FALLBACK_VERDICTS_SQL = """
SELECT group_no, id, CASE WHEN reply_status = 200 THEN is_hateful ELSE 0 END AS is_hateful,
       reply_status <> 200 AS fallback
FROM model_verdicts"""

VERDICT_PER_ID_SQL = _with(_VERDICTS) + "\nSELECT id, verdict, n_replies, fallback FROM verdicts"

FAILED_REQUESTS_SQL = """
SELECT group_no, min(reply_status) AS reply_status, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       min(replied_at) AS first_replied_at
FROM model_verdicts WHERE reply_status <> 200 GROUP BY group_no"""

CONFLICTING_VERDICTS_SQL = """
SELECT id, count(*) AS n_replies, count(*) FILTER (WHERE is_hateful = 1) AS n_hateful
FROM model_verdicts WHERE reply_status = 200 GROUP BY id
HAVING count(*) FILTER (WHERE is_hateful = 1) > 0 AND count(*) FILTER (WHERE is_hateful = 0) > 0"""

ERASED_LABELS_SQL = _BASE + """
SELECT id, "user", source, fallback FROM labelled WHERE incoming_is_hateful = 1 AND is_hateful = 0"""

UNANSWERED_MESSAGES_SQL = _with(_FILE_ROWS, _FEED_DECODED, _FEED_ROWS, _MESSAGES) + """
SELECT id, "user", source FROM messages m
WHERE id IS NOT NULL AND text IS NOT NULL AND NOT EXISTS (SELECT 1 FROM model_verdicts v WHERE v.id = m.id)"""

ORPHAN_VERDICTS_SQL = _with(_FILE_ROWS, _FEED_DECODED, _FEED_ROWS, _MESSAGES) + """
SELECT group_no, id, reply_status, is_hateful FROM model_verdicts v
WHERE NOT EXISTS (SELECT 1 FROM messages m WHERE m.id = v.id)"""

VERDICT_COVERAGE_SQL = _BASE + """
SELECT source, count(*) AS n_sent,
       count(*) FILTER (WHERE detected_is_hateful IS NOT NULL AND NOT fallback) AS answered,
       count(*) FILTER (WHERE fallback) AS fallback_only,
       count(*) FILTER (WHERE detected_is_hateful IS NULL) AS unanswered
FROM labelled WHERE id IS NOT NULL AND text IS NOT NULL GROUP BY source"""

LABEL_AGREEMENT_SQL = _BASE + """
SELECT incoming_is_hateful, detected_is_hateful, count(*) AS n_rows FROM labelled GROUP BY ALL"""

PER_SOURCE_COUNTS_SQL = _BASE + "\nSELECT source, is_hateful, count(*) AS n_rows FROM labelled GROUP BY ALL"

FILE_INVENTORY_SQL = """
SELECT source_file, regexp_extract(source_file, 'incoming/([^/]*)/', 1) AS partition,
       min(arrived_at) AS first_arrived_at, count(*) AS deliveries, arg_min(n, arrived_at) AS n_rows
FROM (SELECT source_file, arrived_at, count(*) AS n FROM chat_messages GROUP BY ALL)
GROUP BY source_file"""

MESSAGE_QUALITY_REPORT_SQL = (_with(_FILE_ROWS, _FEED_DECODED, _FEED_ROWS, _MESSAGES) + r"""
SELECT source, count(*) AS n_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE text = '') AS empty_text,
       count(*) FILTER (WHERE regexp_full_match(text, '[ \t\n\v\f\r]+')) AS blank_text,
       count(*) FILTER (WHERE regexp_matches(text, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F\xA0]')) AS control_text,
       count(*) FILTER (WHERE "user" IS NULL) AS null_user,
       count(*) FILTER (WHERE is_hateful NOT IN (0, 1)) AS bad_label,
       count(*) FILTER (WHERE is_hateful IS NULL) AS null_label
FROM messages GROUP BY source""")

REPEATED_MESSAGE_IDS_SQL = _with(_FILE_ROWS) + """
SELECT id, count(*) AS n_rows, count(DISTINCT (type, text, "user", is_hateful)) AS n_variants
FROM file_rows WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2"""

CONFORM_CORPUS_MESSAGES_SQL = """
SELECT type, id, text, "user",
       CASE WHEN regexp_full_match(is_hateful, '[0-9]+') THEN TRY_CAST(is_hateful AS INTEGER) END AS is_hateful
FROM corpus_rows"""

CORPUS_LABEL_COUNTS_SQL = """
SELECT channel,
       CASE WHEN regexp_full_match(is_hateful, '[0-9]+') THEN TRY_CAST(is_hateful AS INTEGER) END AS is_hateful,
       count(*) AS n_rows
FROM corpus_rows GROUP BY ALL"""

_CHUNK_BOUNDS = """
WITH total AS (SELECT count(*) AS n FROM corpus_rows),
sizes AS (
  SELECT c AS chunk_id, 1000 + CAST('0x' || substr(md5('42:' || c), 1, 8) AS BIGINT) % 1000 AS size
  FROM total, range(0, CAST(greatest(ceil(n / 1000.0), 1) AS BIGINT)) t(c)),
ends AS (SELECT chunk_id, size, sum(size) OVER (ORDER BY chunk_id) AS end_row FROM sizes),
bounds AS (
  SELECT chunk_id, end_row - size + 1 AS first_row, least(end_row, n) AS last_row, n AS total_rows
  FROM ends, total WHERE end_row - size + 1 <= n)"""

ASSIGN_CHUNKS_SQL = _CHUNK_BOUNDS + """,
numbered AS (SELECT id, row_number() OVER (ORDER BY id ASC NULLS FIRST) AS row_num FROM corpus_rows)
SELECT id, row_num, CAST(chunk_id AS INTEGER) AS chunk_id
FROM numbered JOIN bounds ON row_num BETWEEN first_row AND last_row"""

CHUNK_MANIFEST_SQL = _CHUNK_BOUNDS + """
SELECT CAST(chunk_id AS INTEGER) AS chunk_id, last_row - first_row + 1 AS n_rows,
       total_rows - last_row AS remaining_rows, total_rows
FROM bounds"""

SPLIT_HEAD_SQL = """
WITH numbered AS (SELECT id, row_number() OVER (ORDER BY id ASC NULLS FIRST) AS row_num FROM corpus_rows)
SELECT CASE WHEN row_num <= 1000 THEN 'head' ELSE 'rest' END AS part,
       CASE WHEN row_num <= 1000 THEN row_num ELSE row_num - 1000 END AS row_num, id
FROM numbered"""

EXPORT_CHUNKS_SQL = """
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY id ASC NULLS FIRST) AS row_num FROM corpus_rows)
SELECT id, type, text, "user", is_hateful, channel FROM numbered"""

CORPUS_INGEST_SQL = "SELECT * FROM corpus_rows"

CORPUS_REPLAY_STATS_SQL = _with(_VERDICTS) + """,
conformed AS (
  SELECT type, id, text, "user",
         CASE WHEN regexp_full_match(is_hateful, '[0-9]+') THEN TRY_CAST(is_hateful AS INTEGER) END AS is_hateful
  FROM corpus_rows),
labelled AS (
  SELECT c.id, c."user", coalesce(v.verdict, c.is_hateful) AS is_hateful
  FROM conformed c LEFT JOIN verdicts v ON c.id = v.id AND c.text IS NOT NULL)
SELECT "user", count(*) FILTER (WHERE is_hateful = 1) AS hateful_count, count(id) AS total_count
FROM labelled GROUP BY ALL"""

_TIMED = """
timed AS (
  SELECT c.type, c.id, c.text, c."user", c.is_hateful, 'file' AS source, c.arrived_at AS arrival
  FROM chat_messages c
  JOIN (SELECT source_file, min(arrived_at) AS first_at FROM chat_messages GROUP BY source_file) f
    ON c.source_file = f.source_file AND c.arrived_at = f.first_at
  UNION ALL
  SELECT type, id, text, "user", is_hateful, 'feed' AS source, received_at AS arrival FROM feed_rows)"""

HOURLY_HATE_TREND_SQL = _with(_FEED_DECODED, _FEED_ROWS, _TIMED, _VERDICTS) + """
SELECT source, date_trunc('hour', arrival) AS hour, count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(v.verdict, t.is_hateful) = 1) AS n_hateful,
       (count(*) FILTER (WHERE coalesce(v.verdict, t.is_hateful) = 1))::DOUBLE / count(*) AS hateful_share
FROM timed t LEFT JOIN verdicts v ON t.id = v.id AND t.text IS NOT NULL
GROUP BY ALL"""

REPEAT_OFFENDERS_SQL = _STATS + """
SELECT "user", count(*) FILTER (WHERE is_hateful = 1) AS hateful_count, count(id) AS total_count,
       (count(*) FILTER (WHERE is_hateful = 1))::DOUBLE / count(*) AS hateful_share
FROM labelled GROUP BY "user" HAVING count(*) FILTER (WHERE is_hateful = 1) >= 3"""

USER_FIRST_OFFENCE_SQL = _with(_FEED_DECODED, _FEED_ROWS, _TIMED, _VERDICTS) + """,
lab AS (SELECT t.*, coalesce(v.verdict, t.is_hateful) AS label
        FROM timed t LEFT JOIN verdicts v ON t.id = v.id AND t.text IS NOT NULL),
ranked AS (
  SELECT *,
         rank() OVER (PARTITION BY "user"
                      ORDER BY arrival NULLS FIRST, source NULLS FIRST, id NULLS FIRST, text NULLS FIRST) - 1
           AS messages_before,
         row_number() OVER (PARTITION BY "user", label = 1
                            ORDER BY arrival NULLS FIRST, source NULLS FIRST, id NULLS FIRST, text NULLS FIRST)
           AS n_in_label
  FROM lab)
SELECT "user", arrival AS first_offence_at, source, id, text, messages_before
FROM ranked WHERE label = 1 AND n_in_label = 1"""

USER_NAME_VARIANTS_SQL = _STATS + """,
named AS (
  SELECT *, lower(translate(trim("user", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'İΣ', 'iσ')) AS name
  FROM user_stats WHERE "user" IS NOT NULL)
SELECT name, list("user" ORDER BY "user") AS spellings, sum(hateful_count)::BIGINT AS hateful_count,
       sum(total_count)::BIGINT AS total_count
FROM named GROUP BY name HAVING count(*) > 1"""

OTHERS_MESSAGES_SQL = MESSAGE_STORE_SQL + """ WHERE "user" IS DISTINCT FROM 'botwatch_7'"""

USER_SESSIONS_SQL = _with(_FEED_DECODED, _FEED_ROWS, _VERDICTS) + """,
said AS (
  SELECT f."user", f.received_at AS moment, coalesce(v.verdict, f.is_hateful) = 1 AS hateful
  FROM feed_rows f LEFT JOIN verdicts v ON f.id = v.id AND f.text IS NOT NULL WHERE f."user" IS NOT NULL),
paused AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY "user" ORDER BY moment) > INTERVAL 30 MINUTE, true) AS starts FROM said),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY "user" ORDER BY moment) AS session FROM paused)
SELECT "user", min(moment) AS started_at, max(moment) AS ended_at, count(*) AS n_messages,
       count(*) FILTER (WHERE hateful) AS n_hateful
FROM numbered GROUP BY "user", session"""

HATEFUL_PHRASES_SQL = _BASE + f""",
said AS (
  SELECT row_number() OVER () AS n, coalesce(is_hateful = 1, false) AS hateful,
         list_filter(regexp_split_to_array(text, '{_SPACE}+'), lambda w: w <> '') AS w
  FROM labelled WHERE text IS NOT NULL),
held AS (
  SELECT n, hateful, unnest(w) AS phrase FROM said
  UNION
  SELECT n, hateful, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS phrase FROM said),
counts AS (
  SELECT phrase, count(*) FILTER (WHERE hateful) AS n_hateful, count(*) FILTER (WHERE NOT hateful) AS n_other
  FROM held GROUP BY phrase HAVING bool_or(hateful)),
smoothed AS (
  SELECT *, n_hateful + 0.5::DOUBLE AS a, n_other + 0.5::DOUBLE AS b,
         (SELECT count(*) FROM said WHERE hateful) - n_hateful + 0.5::DOUBLE AS c,
         (SELECT count(*) FROM said WHERE NOT hateful) - n_other + 0.5::DOUBLE AS d
  FROM counts)
SELECT phrase, n_hateful, n_other, ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS score
FROM smoothed
WHERE NOT (lower(string_split(phrase, ' ')[1]) IN (SELECT lower(word) FROM stop_list WHERE word IS NOT NULL)
           AND lower(string_split(phrase, ' ')[-1]) IN (SELECT lower(word) FROM stop_list WHERE word IS NOT NULL))"""

COPIED_MESSAGE_RAIDS_SQL = _with(_FEED_DECODED, _FEED_ROWS, _TIMED) + rf""",
said AS (
  SELECT lower(translate(trim(regexp_replace(replace(regexp_replace(text, '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]', '', 'g'), chr(160), ' '),
                                             '{_SPACE}+', ' ', 'g')), 'İΣ', 'iσ')) AS said, "user", arrival
  FROM timed WHERE "user" IS NOT NULL),
paused AS (
  SELECT *, coalesce(arrival - lag(arrival) OVER (PARTITION BY said ORDER BY arrival) > INTERVAL 10 MINUTE, true) AS starts
  FROM said WHERE said <> ''),
numbered AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY said ORDER BY arrival) AS wave FROM paused)
SELECT said AS text, min(arrival) AS started_at, max(arrival) AS ended_at, count(*) AS n_messages,
       list(DISTINCT "user" ORDER BY "user") AS users
FROM numbered GROUP BY said, wave HAVING count(DISTINCT "user") >= 3"""

HATEFUL_MESSAGE_CONTEXT_SQL = _with(_FEED_DECODED, _FEED_ROWS, _VERDICTS) + """,
chat AS (
  SELECT f.frame_id, f.received_at, f."user", f.text, coalesce(v.verdict, f.is_hateful) AS label,
         {'frame_id': frame_id, 'user': "user", 'text': text} AS said
  FROM feed_rows f LEFT JOIN verdicts v ON f.id = v.id AND f.text IS NOT NULL),
around AS (
  SELECT *, list(said) OVER (ORDER BY received_at, frame_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS before,
         list(said) OVER (ORDER BY received_at, frame_id ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS after
  FROM chat)
SELECT frame_id, received_at, "user", text, coalesce(before, []) AS before, coalesce(after, []) AS after
FROM around WHERE label = 1"""
