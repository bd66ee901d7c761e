"""Reference SQL for the dictionary, note and topic-label jobs, in DuckDB's dialect.

Each constant computes the same rows as the job of the same name in
:mod:`clinstream.plans.codes`, over views named after the input tables
(``hl7_files``, ``code_dictionary``, ``stop_terms``).  They serve as checks
of the jobs.
"""

from clinstream.plans.messages_sql import (HEADERS_CTE, MESSAGES_CTE, OBSERVATIONS_CTE,
                                           SEGMENTS_CTE, WHITESPACE)

# Prepared dictionary rows, one code document each, with lower-case tokens.
_CODE_DOCS = """
code_docs AS (
  SELECT row_number() OVER () AS doc, loinc_num AS code,
         list_transform(
           list_filter(
             list_transform(string_split(coalesce(relatednames2, ''), ';'),
                            lambda p: regexp_replace(p, '[^A-Za-z0-9]', '', 'g')),
             lambda t: length(t) > 0),
           lambda t: lower(t)) AS tokens
  FROM (SELECT DISTINCT loinc_num, component, status, relatednames2 FROM code_dictionary)),
code_tokens AS (
  SELECT doc, code, unnest(tokens) AS term FROM code_docs),
vocabulary AS (
  SELECT term, CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS term_index,
         n, doc_count
  FROM (SELECT term, count(*) AS n, count(DISTINCT doc) AS doc_count
        FROM code_tokens GROUP BY term)
  QUALIFY row_number() OVER (ORDER BY n DESC, term) <= 100000),
doc_term_counts AS (
  SELECT doc, code, term, count(*) AS count FROM code_tokens GROUP BY doc, code, term)
"""

_VISITS = f"""
visits AS (
  SELECT source, message_no, seq, message_id, patient_name, message_date,
         replace(observation_value, '_', ' ') AS reason_for_visit,
         list_filter(
           list_transform(
             regexp_split_to_array(coalesce(replace(observation_value, '_', ' '), ''),
                                   '{WHITESPACE}+'),
             lambda p: lower(regexp_replace(p, '[^A-Za-z0-9]', '', 'g'))),
           lambda t: length(t) > 0) AS note_terms
  FROM observations),
stop_list AS (SELECT list(term) AS stops FROM stop_terms),
visit_terms AS (
  SELECT v.*, list_filter(note_terms, lambda t: NOT list_contains(s.stops, t)) AS terms
  FROM visits v CROSS JOIN stop_list s)
"""

_WEIGHTS = """
docs AS (
  SELECT 'code' AS doc_kind, loinc_num AS doc_id,
         try_cast(split_part(loinc_num, '-', 1) AS BIGINT) AS x, false AS empty
  FROM (SELECT DISTINCT loinc_num FROM code_dictionary)
  UNION ALL
  SELECT 'visit', source || '#' || CAST(message_no AS VARCHAR) || '#' || CAST(seq AS VARCHAR),
         CAST(message_no AS BIGINT) * 1000 + seq, len(terms) = 0
  FROM visit_terms),
raw AS (
  SELECT doc_kind, doc_id, empty,
         1 + (x * 1) % 5 AS r1, 1 + (x * 2) % 5 AS r2, 1 + (x * 3) % 5 AS r3,
         1 + (x * 4) % 5 AS r4
  FROM docs),
weights AS (
  SELECT doc_kind, doc_id,
         CASE WHEN empty THEN 0.0 ELSE r1 / (r1 + r2 + r3 + r4) END AS topic_1,
         CASE WHEN empty THEN 0.0 ELSE r2 / (r1 + r2 + r3 + r4) END AS topic_2,
         CASE WHEN empty THEN 0.0 ELSE r3 / (r1 + r2 + r3 + r4) END AS topic_3,
         CASE WHEN empty THEN 0.0 ELSE r4 / (r1 + r2 + r3 + r4) END AS topic_4
  FROM raw),
labels AS (
  SELECT doc_kind, doc_id,
         CASE
           WHEN topic_1 IS NULL OR topic_2 IS NULL OR topic_3 IS NULL OR topic_4 IS NULL
             THEN NULL
           WHEN topic_1 = 0 AND topic_2 = 0 AND topic_3 = 0 AND topic_4 = 0 THEN NULL
           WHEN topic_1 >= topic_2 AND topic_1 >= topic_3 AND topic_1 >= topic_4 THEN 'Topic_1'
           WHEN topic_2 >= topic_3 AND topic_2 >= topic_4 THEN 'Topic_2'
           WHEN topic_3 >= topic_4 THEN 'Topic_3'
           ELSE 'Topic_4'
         END AS issue
  FROM weights)
"""

_VISIT_CHAIN = f"{MESSAGES_CTE}, {HEADERS_CTE}, {SEGMENTS_CTE}, {OBSERVATIONS_CTE}, {_VISITS}"

FIT_VOCABULARY_SQL = f"WITH {_CODE_DOCS} SELECT term, term_index, n, doc_count FROM vocabulary"

TERM_COUNTS_SQL = f"""
WITH {_CODE_DOCS}
SELECT c.code, c.term, v.term_index, c.count
FROM doc_term_counts c JOIN vocabulary v ON c.term = v.term
"""

TF_IDF_SQL = f"""
WITH {_CODE_DOCS},
counted AS (SELECT c.code, c.term, v.term_index, c.count
            FROM doc_term_counts c JOIN vocabulary v ON c.term = v.term),
df AS (SELECT term, count(*) AS df FROM counted GROUP BY term)
SELECT code, term, term_index,
       count * ln(((SELECT count(*) FROM code_docs) + 1) / (df + 1)) AS weight
FROM counted JOIN df USING (term)
"""

NOTE_TERM_TOP_K_SQL = f"""
WITH {_VISIT_CHAIN},
occurrences AS (SELECT source, message_no, seq, unnest(terms) AS term FROM visit_terms)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n, n_visits
FROM (SELECT term, count(*) AS n, count(DISTINCT (source, message_no, seq)) AS n_visits
      FROM occurrences GROUP BY term)
QUALIFY row_number() OVER (ORDER BY n DESC, term) <= 100
"""

FREE_TEXT_NOTE_SEARCH_SQL = f"""
WITH {_VISIT_CHAIN}
SELECT source, message_no, seq, message_id, patient_name, message_date, reason_for_visit
FROM visits
WHERE list_contains(note_terms, 'chest') AND list_contains(note_terms, 'pain')
"""

TOPIC_COLUMNS_SQL = f"""
WITH {_VISIT_CHAIN}, {_WEIGHTS}
SELECT doc_kind, doc_id, topic_1, topic_2, topic_3, topic_4 FROM weights
"""

DOMINANT_TOPIC_SQL = f"""
WITH {_VISIT_CHAIN}, {_WEIGHTS}
SELECT doc_kind, doc_id, issue FROM labels
"""

VISIT_CODE_MATCHES_SQL = f"""
WITH {_VISIT_CHAIN}, {_WEIGHTS}
SELECT v.source, v.message_no, v.seq, v.message_id, v.patient_name, v.message_date,
       v.reason_for_visit, c.doc_id AS code
FROM visit_terms v
JOIN labels lv ON lv.doc_kind = 'visit'
              AND lv.doc_id = v.source || '#' || CAST(v.message_no AS VARCHAR) || '#'
                              || CAST(v.seq AS VARCHAR)
JOIN labels c ON c.doc_kind = 'code' AND c.issue = lv.issue
WHERE lv.issue IS NOT NULL
"""

# The 20 codes best matching the query 'fasting glucose': per query term the code's highest
# TF-IDF weight, summed over the terms; ties by code.
CODE_SEARCH_RANKED_SQL = f"""
WITH {_CODE_DOCS},
counted AS (SELECT c.code, c.term, c.count
            FROM doc_term_counts c JOIN vocabulary v ON c.term = v.term),
df AS (SELECT term, count(*) AS df FROM counted GROUP BY term),
weights AS (
  SELECT code, term, count * ln(((SELECT count(*) FROM code_docs) + 1) / (df + 1)) AS weight
  FROM counted JOIN df USING (term)),
scored AS (
  SELECT code, sum(w) AS score
  FROM (SELECT code, term, max(weight) AS w FROM weights
        WHERE term IN ('fasting', 'glucose') GROUP BY code, term)
  GROUP BY code)
SELECT CAST(row_number() OVER (ORDER BY score DESC, code) AS INTEGER) AS rank, code, score
FROM scored
QUALIFY row_number() OVER (ORDER BY score DESC, code) <= 20
"""
