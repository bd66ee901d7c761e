"""Reference SQL for the landed-file jobs, in DuckDB's dialect.

Each constant computes the same rows as the job of the same name in
:mod:`clinstream.plans.messages`, over views named after the input tables
(``hl7_files``, ``code_dictionary``).  They are written independently of the
Spark code, with DuckDB's own string and list functions, and serve as
checks of the jobs.
"""

# White space stripped from line ends: ASCII spaces and controls \t \n \v \f \r,
# the separators \x1c-\x1f, NEL, no-break space and the Unicode spaces.
WHITESPACE = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")

# Every message of every landed file.  A private-use character marks lines
# that start with MSH, since the regular expressions have no look-ahead.
LANDED_MESSAGES_SQL = f"""
SELECT source, CAST(generate_subscripts(parts, 1) AS INTEGER) AS message_no,
       regexp_replace(unnest(parts), '^' || chr(57344), '') AS message
FROM (
  SELECT source,
         list_filter(
           string_split(
             list_aggregate(
               list_transform(kept, lambda l: CASE WHEN starts_with(l, 'MSH')
                                                   THEN chr(57344) || l ELSE l END),
               'string_agg', chr(13)),
             chr(13) || chr(57344)),
           lambda c: length(c) >= 4) AS parts
  FROM (
    SELECT source,
           list_filter(
             list_transform(
               string_split(replace(replace(content, chr(13) || chr(10), chr(13)),
                                    chr(10), chr(13)), chr(13)),
               lambda l: regexp_replace(l, '^{WHITESPACE}+|{WHITESPACE}+$', '', 'g')),
             lambda l: length(l) > 0) AS kept
    FROM hl7_files))
"""

MESSAGES_CTE = f"messages AS ({LANDED_MESSAGES_SQL})"

HEADERS_CTE = r"""
headers AS (
  SELECT source, message_no, message, first_line, is_msh, lines,
         CASE WHEN is_msh THEN nullif(string_split(first_line, '|')[10], '') END AS message_id,
         CASE WHEN is_msh
                   AND regexp_full_match(substr(string_split(first_line, '|')[7], 1, 8),
                                         '[0-9]{8}')
              THEN CAST(try_strptime(substr(string_split(first_line, '|')[7], 1, 8), '%Y%m%d')
                        AS DATE) END AS message_date,
         replace(string_split(pid, '|')[6], '^', ' ') AS patient_name,
         CASE WHEN string_split(pid, '|')[12] IS NOT NULL
              THEN replace(replace(array_to_string(
                     list_slice(regexp_split_to_array(string_split(pid, '|')[12], '[\^,]'), 1, 4),
                     ', '), '[', ''), ']', '') END AS patient_address,
         CASE WHEN string_split(pid, '|')[4] IS NOT NULL
              THEN nullif(split_part(split_part(string_split(pid, '|')[4], '~', 1), '^', 1), '')
              END AS mrn
  FROM (
    SELECT source, message_no, message,
           string_split(message, chr(13)) AS lines,
           string_split(message, chr(13))[1] AS first_line,
           coalesce(starts_with(string_split(message, chr(13))[1], 'MSH'), false) AS is_msh,
           list_filter(string_split(message, chr(13)),
                       lambda l: split_part(l, '|', 1) = 'PID')[1] AS pid
    FROM messages))
"""

SEGMENTS_CTE = r"""
segments AS (
  SELECT source, message_no, message_id, message_date, patient_name, patient_address,
         segment_id, seq,
         CAST(row_number() OVER (PARTITION BY source, message_no, segment_id ORDER BY seq)
              AS INTEGER) AS occurrence,
         segment_value,
         CAST(len(string_split(segment_value, '|')) - 1
              + CASE WHEN segment_id = 'MSH' THEN 1 ELSE 0 END AS INTEGER) AS field_count,
         CAST(len(list_filter(string_split(segment_value, '|')[2:], lambda e: length(e) > 0))
              + CASE WHEN segment_id = 'MSH' THEN 1 ELSE 0 END AS INTEGER) AS valued_count
  FROM (
    SELECT source, message_no, message_id, message_date, patient_name, patient_address,
           CAST(generate_subscripts(lines, 1) AS INTEGER) AS seq,
           unnest(lines) AS segment_value
    FROM headers)
  CROSS JOIN LATERAL (SELECT split_part(segment_value, '|', 1) AS segment_id))
"""

OBSERVATIONS_CTE = """
observations AS (
  SELECT source, message_no, seq, message_id, patient_name, message_date, segment_value,
         string_split(segment_value, '|')[6] AS observation_value,
         string_split(segment_value, '|') AS parts
  FROM segments WHERE segment_id = 'OBX')
"""

SPLIT_MESSAGES_SQL = f"WITH {MESSAGES_CTE} SELECT source, message_no, message FROM messages"

MESSAGE_HEADERS_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE} "
                       "SELECT source, message_no, message_id, message_date FROM headers")

PATIENT_NAMES_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE} "
                     "SELECT source, message_no, patient_name FROM headers")

PATIENT_ADDRESSES_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE} "
                         "SELECT source, message_no, patient_address FROM headers")

MESSAGE_PATIENTS_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE} "
                        "SELECT source, message_no, message_id, patient_name, patient_address "
                        "FROM headers")

# Header values with apostrophes and backslashes deleted.
SCRUBBED_PATIENTS_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE} "
                         "SELECT source, message_no, "
                         "regexp_replace(message_id, '[''\\\\]', '', 'g') AS message_id, "
                         "regexp_replace(patient_name, '[''\\\\]', '', 'g') AS patient_name, "
                         "regexp_replace(patient_address, '[''\\\\]', '', 'g') "
                         "AS patient_address FROM headers")

INDEX_SEGMENTS_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE} "
                      "SELECT source, message_no, seq, segment_id, occurrence, segment_value "
                      "FROM segments")

SEGMENT_FIELD_COUNTS_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE} "
                            "SELECT source, message_no, seq, field_count, valued_count "
                            "FROM segments")

SEGMENT_TABLE_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE} "
                     "SELECT source, message_no, message_id, message_date, patient_name, "
                     "patient_address, segment_id, seq, occurrence, segment_value, field_count, "
                     "valued_count FROM segments")

DATED_SEGMENTS_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE} "
                      "SELECT source, message_no, message_id, message_date, patient_name, "
                      "patient_address, segment_id, seq, occurrence, segment_value, field_count, "
                      "valued_count FROM segments WHERE message_date IS NOT NULL")

OBSERVATION_VALUES_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE} "
                          "SELECT source, message_no, seq, message_id, patient_name, "
                          "message_date, observation_value FROM observations")

VISIT_REASONS_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE} "
                     "SELECT source, message_no, seq, message_id, patient_name, message_date, "
                     "replace(observation_value, '_', ' ') AS reason_for_visit "
                     "FROM observations")

MESSAGE_TYPE_PROFILE_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}
SELECT CASE WHEN is_msh THEN nullif(string_split(first_line, '|')[9], '') END AS message_type,
       count(*) AS n_messages,
       avg(len(lines)) AS avg_segments,
       CAST(sum(CASE WHEN list_contains(list_transform(lines, lambda l: split_part(l, '|', 1)),
                                        'PID') THEN 1 ELSE 0 END) AS BIGINT) AS n_with_pid,
       CAST(sum(CASE WHEN list_contains(list_transform(lines, lambda l: split_part(l, '|', 1)),
                                        'OBX') THEN 1 ELSE 0 END) AS BIGINT) AS n_with_obx
FROM headers GROUP BY 1
"""

SEGMENT_COMPLETENESS_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}
SELECT segment_id, count(*) AS n_segments,
       count(DISTINCT (source, message_no)) AS n_messages,
       avg(CASE WHEN field_count > 0 THEN valued_count / field_count END) AS avg_fill,
       max(field_count) AS max_fields
FROM segments GROUP BY segment_id
"""

CONDITION_OUTCOMES_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE}
SELECT parts[4] AS condition, observation_value AS value,
       count(DISTINCT (source, message_no)) AS n_messages,
       min(message_date) AS first_date, max(message_date) AS last_date
FROM observations WHERE length(parts[4]) > 0
GROUP BY parts[4], observation_value
"""

UNKNOWN_OBSERVATION_CODES_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE},
coded AS (SELECT source, message_no, nullif(split_part(parts[4], '^', 1), '') AS code
          FROM observations)
SELECT code, count(*) AS n_segments, count(DISTINCT (source, message_no)) AS n_messages
FROM coded
WHERE code IS NOT NULL AND code NOT IN (SELECT loinc_num FROM code_dictionary)
GROUP BY code
"""

NUMERIC_OBSERVATIONS_CTE = """
numeric_obs AS (
  SELECT source, message_no, seq, message_id, observation_value,
         nullif(split_part(parts[4], '^', 1), '') AS code,
         coalesce(regexp_full_match(trim(observation_value, chr(9) || chr(10) || chr(11)
                                         || chr(12) || chr(13) || ' '),
                                    '[+-]?[0-9]+(\\.[0-9]+)?'), false) AS is_number,
         trim(observation_value, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ')
           AS trimmed
  FROM observations WHERE parts[3] = 'NM')
"""

OBSERVATION_VALUE_STATS_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE}, {NUMERIC_OBSERVATIONS_CTE}
SELECT code, count(*) AS n_values, count(CASE WHEN is_number THEN 1 END) AS n_numeric,
       min(CASE WHEN is_number THEN CAST(trimmed AS DOUBLE) END) AS min_value,
       max(CASE WHEN is_number THEN CAST(trimmed AS DOUBLE) END) AS max_value,
       avg(CASE WHEN is_number THEN CAST(trimmed AS DOUBLE) END) AS mean_value
FROM numeric_obs WHERE code IS NOT NULL GROUP BY code
"""

INVALID_NUMERIC_OBSERVATIONS_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE}, {NUMERIC_OBSERVATIONS_CTE}
SELECT source, message_no, seq, message_id, code, observation_value
FROM numeric_obs WHERE NOT is_number
"""

PATIENT_MESSAGE_HISTORY_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}
SELECT mrn, count(*) AS n_messages, count(DISTINCT message_id) AS n_control_ids,
       count(DISTINCT source) AS n_files, min(message_date) AS first_date,
       max(message_date) AS last_date
FROM headers WHERE mrn IS NOT NULL GROUP BY mrn
"""

LATEST_PATIENT_CONTACT_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE},
ranked AS (
  SELECT mrn, patient_name, patient_address, message_id, message_date,
         count(*) OVER (PARTITION BY mrn) AS n_messages,
         row_number() OVER (PARTITION BY mrn
                            ORDER BY message_date DESC NULLS LAST, source DESC,
                                     message_no DESC) AS rn
  FROM headers WHERE mrn IS NOT NULL)
SELECT mrn, patient_name, patient_address, message_id, message_date, n_messages
FROM ranked WHERE rn = 1
"""

FIELDS_CTE = """
fields AS (
  SELECT source, message_no, seq, f.field_id AS field_id, f.field_value AS field_value
  FROM (
    SELECT source, message_no, seq,
           unnest(CASE WHEN segment_id = 'MSH'
                       THEN list_prepend({'field_id': 'MSH_1', 'field_value': '|'}, flds)
                       ELSE flds END) AS f
    FROM (
      SELECT source, message_no, seq, segment_id,
             list_filter(
               list_transform(string_split(segment_value, '|')[2:],
                              lambda v, i: {'field_id': segment_id || '_' || CAST(
                                              i + CASE WHEN segment_id = 'MSH' THEN 1 ELSE 0 END
                                              AS VARCHAR),
                                            'field_value': v}),
               lambda x: length(x.field_value) > 0) AS flds
      FROM segments)))
"""

REPETITIONS_CTE = """
repetitions AS (
  SELECT source, message_no, seq, field_id, r.rep AS rep, r.field_value AS field_value
  FROM (
    SELECT source, message_no, seq, field_id,
           unnest(list_filter(
             list_transform(string_split(field_value, '~'),
                            lambda v, k: {'rep': CAST(k AS INTEGER), 'field_value': v}),
             lambda x: length(x.field_value) > 0)) AS r
    FROM fields WHERE contains(field_value, '~') AND field_id <> 'MSH_2'))
"""

INDEX_FIELDS_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {FIELDS_CTE} "
                    "SELECT source, message_no, seq, field_id, field_value FROM fields")

FIELD_COMPONENTS_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {FIELDS_CTE}
SELECT source, message_no, seq, c.field_id AS field_id, c.field_value AS field_value
FROM (
  SELECT source, message_no, seq,
         unnest(list_filter(
           list_transform(string_split(field_value, '^'),
                          lambda v, m: {{'field_id': field_id || '_' || CAST(m AS VARCHAR),
                                         'field_value': v}}),
           lambda x: length(x.field_value) > 0)) AS c
  FROM fields
  WHERE NOT contains(field_value, '~') AND field_id <> 'MSH_2' AND contains(field_value, '^'))
"""

FIELD_REPETITIONS_SQL = (f"WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {FIELDS_CTE}, "
                         f"{REPETITIONS_CTE} "
                         "SELECT source, message_no, seq, field_id, rep, field_value "
                         "FROM repetitions")

REPETITION_COMPONENTS_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {FIELDS_CTE}, {REPETITIONS_CTE}
SELECT source, message_no, seq, c.field_id AS field_id, rep, c.field_value AS field_value
FROM (
  SELECT source, message_no, seq, rep,
         unnest(list_filter(
           list_transform(string_split(field_value, '^'),
                          lambda v, m: {{'field_id': field_id || '_' || CAST(m AS VARCHAR),
                                         'field_value': v}}),
           lambda x: length(x.field_value) > 0)) AS c
  FROM repetitions WHERE contains(field_value, '^'))
"""

FLAG_MALFORMED_MESSAGES_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}
SELECT source, message_no, problem, message_id, message_date, patient_name, patient_address
FROM (
  SELECT *, unnest(list_filter([
           CASE WHEN NOT is_msh THEN 'no_msh' END,
           CASE WHEN is_msh AND message_id IS NULL THEN 'no_control_id' END,
           CASE WHEN is_msh AND message_date IS NULL THEN 'no_date' END,
           CASE WHEN NOT has_pid THEN 'no_pid' END,
           CASE WHEN has_pid AND patient_name IS NULL THEN 'no_name' END,
           CASE WHEN has_pid AND patient_address IS NULL THEN 'no_address' END],
         lambda p: p IS NOT NULL)) AS problem
  FROM (SELECT *, list_contains(list_transform(lines, lambda l: split_part(l, '|', 1)),
                                'PID') AS has_pid
        FROM headers))
"""

DUPLICATE_OBSERVATIONS_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE}
SELECT source, message_no, any_value(message_id) AS message_id, parts[4] AS condition,
       observation_value, count(*) AS n
FROM observations
GROUP BY source, message_no, parts[4], observation_value
HAVING count(*) >= 2
"""

PATIENT_TIMELINE_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}
SELECT patient_name, patient_address,
       CAST(row_number() OVER (PARTITION BY patient_name, patient_address
                               ORDER BY message_date, source, message_no, seq) AS INTEGER) AS step,
       source, message_no, seq, message_id, message_date, segment_id, segment_value
FROM segments WHERE message_date IS NOT NULL AND patient_name IS NOT NULL
"""

ADDRESS_CHANGE_HISTORY_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE},
dated AS (SELECT mrn, message_date, source, message_no, patient_address
          FROM headers WHERE mrn IS NOT NULL AND message_date IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN lag(patient_address) OVER w IS DISTINCT FROM patient_address THEN 1
                 ELSE 0 END AS opens
  FROM dated WINDOW w AS (PARTITION BY mrn ORDER BY message_date, source, message_no)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY mrn ORDER BY message_date, source, message_no
                             ROWS UNBOUNDED PRECEDING) AS run_no
  FROM marked),
runs AS (
  SELECT mrn, run_no, any_value(patient_address) AS patient_address,
         min(message_date) AS valid_from, count(*) AS n_messages
  FROM numbered GROUP BY mrn, run_no)
SELECT mrn, CAST(run_no AS INTEGER) AS run_no, patient_address, valid_from,
       lead(valid_from) OVER (PARTITION BY mrn ORDER BY run_no) AS valid_to, n_messages
FROM runs
"""

OBSERVATION_TRENDS_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE},
numeric_results AS (
  SELECT o.source, o.message_no, o.seq, o.message_date, h.mrn,
         nullif(split_part(o.parts[4], '^', 1), '') AS code,
         CAST(trim(o.observation_value, chr(9) || chr(10) || chr(11) || chr(12) || chr(13)
                   || ' ') AS DOUBLE) AS value
  FROM observations o JOIN headers h USING (source, message_no)
  WHERE o.parts[3] = 'NM' AND o.message_date IS NOT NULL AND h.mrn IS NOT NULL
    AND regexp_full_match(trim(o.observation_value, chr(9) || chr(10) || chr(11) || chr(12)
                               || chr(13) || ' '), '[+-]?[0-9]+(\\.[0-9]+)?')),
ordered AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS step, lag(value) OVER w AS previous_value
  FROM numeric_results WHERE code IS NOT NULL
  WINDOW w AS (PARTITION BY mrn, code ORDER BY message_date, source, message_no, seq))
SELECT mrn, code, step, message_date, source, message_no, seq, value, previous_value,
       value - previous_value AS change
FROM ordered
"""

ABNORMAL_FLAG_SUMMARY_SQL = f"""
WITH {MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE}
SELECT nullif(split_part(parts[4], '^', 1), '') AS code, nullif(parts[9], '') AS abnormal_flag,
       count(*) AS n_results, count(DISTINCT (source, message_no)) AS n_messages
FROM observations
WHERE nullif(split_part(parts[4], '^', 1), '') IS NOT NULL
GROUP BY 1, 2
"""
