"""Reference SQL for the bus jobs, in DuckDB's dialect.

Each constant computes the same rows as the job of the same name in
:mod:`clinstream.plans.bus`, over views named after the input tables
(``hl7_feed``, ``patient_contacts``), using DuckDB's JSON functions
instead of a declared schema.  They serve as checks of the jobs.
"""

_RECORDS = """
records AS (
  SELECT "partition", "offset", "timestamp" AS arrival, value, try(decode(value)) AS txt
  FROM hl7_feed
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1),
classified AS (
  SELECT *,
         CASE
           WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
           WHEN txt IS NULL OR NOT json_valid(txt) THEN 'unparseable'
           WHEN json_type(txt) <> 'OBJECT' THEN 'unparseable'
           WHEN json_type(txt, '$.segments') IS NULL
                OR json_type(txt, '$.segments') = 'NULL' THEN 'no_segments'
           WHEN json_type(txt, '$.segments') <> 'ARRAY' THEN 'unparseable'
           WHEN json_array_length(txt, '$.segments') = 0 THEN 'no_segments'
           WHEN NOT list_bool_and(list_transform(json_extract(txt, '$.segments[*]'),
                                                 lambda e: json_type(e) = 'OBJECT'))
             THEN 'unparseable'
         END AS reason
  FROM records),
accepted AS (
  SELECT "partition", "offset", arrival, value, txt,
         nullif(json_extract_string(txt, '$.id'), 'None') AS message_id,
         CASE WHEN regexp_full_match(substr(nullif(json_extract_string(txt, '$.date'), 'None'),
                                            1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(json_extract_string(txt, '$.date'), 1, 10),
                                     '%Y-%m-%d') AS DATE) END AS message_date,
         nullif(json_extract_string(txt, '$.name'), 'None') AS patient_name,
         nullif(json_extract_string(txt, '$.address'), 'None') AS patient_address,
         CAST(json_array_length(txt, '$.segments') AS INTEGER) AS segment_count
  FROM classified WHERE reason IS NULL)
"""

_SEGMENTS = """
segment_elements AS (
  SELECT "partition", "offset", arrival, message_id, message_date, patient_name,
         patient_address,
         CAST(generate_subscripts(json_extract(txt, '$.segments[*]'), 1) AS INTEGER) AS position,
         unnest(json_extract(txt, '$.segments[*]')) AS s
  FROM accepted),
feed_segments AS (
  SELECT "partition", "offset", arrival, position, message_id, message_date, patient_name,
         patient_address, s,
         CASE WHEN json_type(s, '$._id') = 'VARCHAR' THEN json_extract_string(s, '$._id') END
           AS segment_id,
         CASE WHEN json_type(s, '$.Seq') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(s, '$.Seq') AS INTEGER) END AS seq,
         CASE WHEN json_type(s, '$.Rep') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(s, '$.Rep') AS INTEGER) END AS occurrence,
         CASE WHEN json_type(s, '$.Val') = 'VARCHAR' THEN json_extract_string(s, '$.Val') END
           AS segment_value,
         CASE WHEN json_type(s, '$.FC') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(s, '$.FC') AS INTEGER) END AS field_count,
         CASE WHEN json_type(s, '$.VF') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(s, '$.VF') AS INTEGER) END AS valued_count
  FROM segment_elements)
"""

_FIELDS = """
field_elements AS (
  SELECT *, CAST(generate_subscripts(json_extract(s, '$.Fields[*]'), 1) AS INTEGER)
              AS field_position,
         unnest(json_extract(s, '$.Fields[*]')) AS f
  FROM feed_segments),
feed_fields AS (
  SELECT "partition", "offset", arrival, position, field_position, message_id, message_date,
         patient_name, patient_address, segment_id, seq, segment_value,
         CASE WHEN json_type(f, '$._id') = 'VARCHAR' THEN json_extract_string(f, '$._id') END
           AS field_id,
         CASE WHEN json_type(f, '$.Val') = 'VARCHAR' THEN json_extract_string(f, '$.Val') END
           AS field_value
  FROM field_elements)
"""

_FIRST_MSH = """
with_msh AS (
  SELECT a.*,
         CASE WHEN json_extract_string(txt, '$.segments[0]._id') = 'MSH'
              THEN nullif(string_split(json_extract_string(txt, '$.segments[0].Val'), '|')[4],
                          '') END AS facility,
         CASE WHEN json_extract_string(txt, '$.segments[0]._id') = 'MSH'
              THEN nullif(string_split(json_extract_string(txt, '$.segments[0].Val'), '|')[9],
                          '') END AS message_type,
         CAST(arrival AT TIME ZONE 'UTC' AS DATE) AS arrival_date
  FROM accepted a)
"""

DECODE_FEED_DOCUMENTS_SQL = f"""
WITH {_RECORDS}
SELECT "partition", "offset", arrival, message_id, message_date, patient_name, patient_address,
       segment_count
FROM accepted
"""

REJECTED_RECORDS_SQL = f"""
WITH {_RECORDS}
SELECT "partition", "offset", arrival, reason, value FROM classified WHERE reason IS NOT NULL
"""

FEED_SEGMENTS_SQL = f"""
WITH {_RECORDS}, {_SEGMENTS}
SELECT "partition", "offset", position, message_id, message_date, patient_name, patient_address,
       segment_id, seq, occurrence, segment_value, field_count, valued_count
FROM feed_segments
"""

FEED_FIELDS_SQL = f"""
WITH {_RECORDS}, {_SEGMENTS}, {_FIELDS}
SELECT "partition", "offset", position, field_position, message_id, message_date, patient_name,
       patient_address, segment_id, seq, segment_value, field_id, field_value
FROM feed_fields
"""

DISTINCT_PATIENTS_SQL = f"""
WITH {_RECORDS}
SELECT DISTINCT message_id, patient_name, patient_address FROM accepted
"""

DISTINCT_FIELD_EVENTS_SQL = f"""
WITH {_RECORDS}, {_SEGMENTS}, {_FIELDS}
SELECT DISTINCT message_id, segment_id, seq, field_id, message_date, segment_value, field_value
FROM feed_fields
"""

SEGMENT_EVENTS_SQL = f"""
WITH {_RECORDS}, {_SEGMENTS}
SELECT DISTINCT message_id, segment_id, seq, segment_value, message_date FROM feed_segments
"""

MESSAGE_VOLUME_DAILY_SQL = f"""
WITH {_RECORDS}, {_FIRST_MSH}
SELECT arrival_date, facility, message_type, count(*) AS n_messages,
       count(DISTINCT message_id) AS n_control_ids
FROM with_msh GROUP BY arrival_date, facility, message_type
"""

CONTROL_ID_COLLISIONS_SQL = f"""
WITH {_RECORDS}
SELECT message_id, count(*) AS n_records, count(DISTINCT value) AS n_documents,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM accepted WHERE message_id IS NOT NULL
GROUP BY message_id HAVING count(*) >= 2
"""

REJECTED_FEED_SUMMARY_SQL = f"""
WITH {_RECORDS},
days AS (SELECT CAST(arrival AT TIME ZONE 'UTC' AS DATE) AS arrival_date, reason
         FROM classified)
SELECT arrival_date, reason, count(*) AS n_rejects,
       max(n_total) AS n_total
FROM (SELECT *, count(*) OVER (PARTITION BY arrival_date) AS n_total FROM days)
WHERE reason IS NOT NULL
GROUP BY arrival_date, reason
"""

# The patient table after the whole bus: starting rows, replaced per control ID by the
# offering record with the greatest (timestamp, partition, offset).
PATIENT_TABLE_SQL = f"""
WITH {_RECORDS},
offers AS (
  SELECT message_id, patient_name, patient_address, updated_at, 0 AS rank_,
         NULL::TIMESTAMPTZ AS ts, -1 AS p, -1 AS o
  FROM patient_contacts
  UNION ALL
  SELECT message_id, patient_name, patient_address, arrival, 1, arrival, "partition", "offset"
  FROM accepted WHERE message_id IS NOT NULL)
SELECT message_id, patient_name, patient_address, updated_at
FROM offers
QUALIFY row_number() OVER (PARTITION BY message_id
                           ORDER BY rank_ DESC, ts DESC NULLS LAST, p DESC, o DESC) = 1
"""

# The field-event table after the whole bus: per null-safe five-part key, the entry of the
# greatest (timestamp, partition, offset), the later entry in document order within one record.
FIELD_EVENT_TABLE_SQL = f"""
WITH {_RECORDS}, {_SEGMENTS}, {_FIELDS}
SELECT message_id, segment_id, seq, field_id, message_date, segment_value, field_value
FROM feed_fields
QUALIFY row_number() OVER (PARTITION BY message_id, segment_id, seq, field_id, message_date
                           ORDER BY arrival DESC, "partition" DESC, "offset" DESC,
                                    position DESC, field_position DESC) = 1
"""

# Arrival hours (UTC) and facilities with at least one dated record arriving more than
# 30 days after its message date.
FEED_LAG_ALERTS_SQL = f"""
WITH {_RECORDS}, {_FIRST_MSH},
delays AS (
  SELECT to_timestamp(floor(epoch(arrival) / 3600) * 3600) AS arrival_hour, facility,
         CAST(arrival_date - message_date AS INTEGER) AS delay_days
  FROM with_msh WHERE message_date IS NOT NULL)
SELECT arrival_hour, facility, count(*) AS n_records,
       count(CASE WHEN delay_days > 30 THEN 1 END) AS n_late, max(delay_days) AS max_delay_days
FROM delays GROUP BY arrival_hour, facility
HAVING count(CASE WHEN delay_days > 30 THEN 1 END) > 0
"""
