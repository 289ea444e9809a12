"""Check SQL (DuckDB dialect) stating what the email queries return, over ``mail_corpus`` and ``mail_stream``.

Queries built on hash buckets have no statement here: DuckDB lacks the MurmurHash3 that places tokens in buckets.
"""

from meridian.functions.text import ENGLISH_STOP_WORDS

_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

_WS = r"[ \t\n\r\f\x0B]"

_CLEAN = rf"""
clean AS (
  SELECT message_id, subject, message, spam_ham FROM mail_corpus
  WHERE subject IS NOT NULL AND message IS NOT NULL AND spam_ham IS NOT NULL
    AND NOT regexp_full_match(subject, '{_WS}+')),
parts AS (
  SELECT *, CASE WHEN CAST('0x' || substr(md5(concat_ws(':', message_id, 2)), 1, 8) AS BIGINT) / 4294967296.0 < 0.3
                 THEN 'test' ELSE 'train' END AS part
  FROM clean)
"""


def _words(text: str) -> str:
    trimmed = f"regexp_replace(lower({text}), '{_WS}+$', '')"
    return f"CASE WHEN {trimmed} = '' THEN CAST([] AS VARCHAR[]) ELSE regexp_split_to_array({trimmed}, '{_WS}') END"


EMAIL_NULL_COUNTS = """
SELECT 'message_id' AS column_name, count(*) FILTER (WHERE message_id IS NULL) AS n_null FROM mail_corpus
UNION ALL SELECT 'subject', count(*) FILTER (WHERE subject IS NULL) FROM mail_corpus
UNION ALL SELECT 'message', count(*) FILTER (WHERE message IS NULL) FROM mail_corpus
UNION ALL SELECT 'spam_ham', count(*) FILTER (WHERE spam_ham IS NULL) FROM mail_corpus
UNION ALL SELECT 'sent_date', count(*) FILTER (WHERE sent_date IS NULL) FROM mail_corpus"""

CLEAN_EMAIL_CORPUS = f"WITH {_CLEAN} SELECT message_id, subject, message, spam_ham FROM clean"

EMAIL_TRAIN_TEST_SPLIT = f"WITH {_CLEAN} SELECT message_id, part FROM parts"

MESSAGE_TOKENS = f"""
WITH t AS (SELECT message_id, {_words("message")} AS words FROM mail_corpus WHERE message IS NOT NULL)
SELECT message_id, words, list_filter(words, lambda w: NOT list_contains({_STOP}, w)) AS filtered FROM t"""

SUBJECT_WORDS = """
SELECT message_id, string_split(subject, ' ') AS sub_words FROM mail_corpus WHERE subject IS NOT NULL"""

VOCABULARY_TFIDF = rf"""
WITH {_CLEAN},
tokens AS (SELECT message_id, part, unnest(regexp_extract_all(lower(message), '[\p{{L}}\p{{N}}_]{{2,}}')) AS term
           FROM parts),
counts AS (SELECT message_id, part, term, count(*) AS c FROM tokens GROUP BY ALL),
n AS (SELECT count(*) AS n FROM parts WHERE part = 'train'),
idf AS (SELECT term, ln((1 + (SELECT n FROM n)) / (1 + count(*))) + 1 AS idf FROM counts
        WHERE part = 'train' GROUP BY term),
raw AS (SELECT message_id, term, c * idf AS raw FROM counts JOIN idf USING (term))
SELECT message_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY message_id)) AS weight FROM raw"""

_FEED = """
lines AS (SELECT DISTINCT ON (line_id) line_id, feed, envelope FROM mail_stream),
objs AS (SELECT line_id, feed, envelope,
                CASE WHEN json_valid(envelope) THEN json_type(envelope) = 'OBJECT' ELSE false END AS valid_json
         FROM lines),
entries AS (
  SELECT line_id, feed, k, json_extract(envelope, '$."' || k || '"') AS obj
  FROM (SELECT line_id, feed, envelope, CASE WHEN valid_json THEN json_keys(envelope) END AS keys FROM objs),
       unnest(keys) AS t(k)),
fields AS (
  SELECT line_id, feed, TRY_CAST(k AS BIGINT) AS row_no,
         CASE WHEN json_type(obj) = 'OBJECT' THEN json_keys(obj) END AS ks, obj
  FROM entries),
emails AS (
  SELECT line_id, feed, row_no,
         json_extract_string(obj, '$."' || ks[1] || '"') AS subject,
         lower(json_extract_string(obj, '$."' || ks[2] || '"')) AS message,
         json_extract_string(obj, '$."' || ks[3] || '"') AS class
  FROM fields),
kept AS (
  SELECT *, CASE WHEN class = 'spam' THEN 1.0 ELSE 0.0 END AS label FROM emails
  WHERE row_no IS NOT NULL AND subject IS NOT NULL AND message IS NOT NULL AND class IS NOT NULL)
"""

DECODE_EMAIL_STREAM = f"""WITH {_FEED}
SELECT line_id, feed, row_no, subject, message, class, CAST(label AS DOUBLE) AS label FROM kept"""

EMAIL_BATCH_SUMMARY = f"""WITH {_FEED},
per_line AS (SELECT line_id, count(*) AS n_emails, count(*) FILTER (WHERE class = 'spam') AS n_spam
             FROM kept GROUP BY line_id)
SELECT o.line_id, o.feed, o.valid_json,
       CASE WHEN o.valid_json THEN len(json_keys(o.envelope)) ELSE 0 END AS n_entries,
       coalesce(p.n_emails, 0) AS n_emails,
       CASE WHEN o.valid_json THEN len(json_keys(o.envelope)) ELSE 0 END - coalesce(p.n_emails, 0) AS n_dropped,
       coalesce(p.n_spam, 0) AS n_spam
FROM objs o LEFT JOIN per_line p ON o.line_id = p.line_id"""

_COUNT_VECTORS = f"""
words AS (SELECT line_id, row_no, feed, class, unnest({_words("message")}) AS term FROM kept),
counts AS (SELECT line_id, row_no, term, count(*) AS c FROM words GROUP BY ALL),
totals AS (SELECT line_id, term, sum(c) AS total, count(*) AS docs FROM counts GROUP BY ALL),
vocab AS (
  SELECT line_id, term, CAST(row_number() OVER (PARTITION BY line_id ORDER BY total DESC, term) - 1 AS INTEGER)
         AS term_index
  FROM totals WHERE docs >= 2
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY total DESC, term) <= 3)
"""

COUNT_VECTOR_FEATURES = f"""WITH {_FEED}, {_COUNT_VECTORS}
SELECT c.line_id, c.row_no, c.term, v.term_index, CAST(c.c AS DOUBLE) AS count
FROM counts c JOIN vocab v ON c.line_id = v.line_id AND c.term = v.term"""

MULTINOMIAL_NB_COUNT_VECTORS = f"""WITH {_FEED}, {_COUNT_VECTORS},
train AS (SELECT line_id, row_no, CASE WHEN label = 1.0 THEN 'spam' ELSE 'ham' END AS class FROM kept
          WHERE feed = 'train'),
train_vocab AS (SELECT line_id, term, term_index FROM vocab
                WHERE line_id = (SELECT min(v.line_id) FROM vocab v JOIN train t ON v.line_id = t.line_id)),
classes AS (SELECT * FROM (VALUES ('ham'), ('spam')) AS c(class)),
class_counts AS (SELECT c.class, count(t.row_no) AS class_count FROM classes c LEFT JOIN train t
                 ON c.class = t.class GROUP BY c.class),
x AS (SELECT t.class, v.term_index, CAST(c.c AS DOUBLE) AS x
      FROM train t JOIN counts c ON t.line_id = c.line_id AND t.row_no = c.row_no
      JOIN train_vocab v ON c.term = v.term AND t.line_id >= v.line_id),
grid AS (SELECT cc.class, v.term_index, v.term, cc.class_count FROM class_counts cc, train_vocab v),
sums AS (SELECT g.class, g.term_index, g.term, g.class_count, coalesce(sum(x.x), 0.0) AS feature_sum
         FROM grid g LEFT JOIN x ON g.class = x.class AND g.term_index = x.term_index GROUP BY ALL)
SELECT class, term_index, term, feature_sum,
       ln((feature_sum + 1e-4) / (sum(feature_sum) OVER (PARTITION BY class)
                                  + 3 * 1e-4)) AS log_theta,
       class_count,
       CASE WHEN class_count > 0 THEN ln(class_count / (SELECT sum(class_count) FROM class_counts)) END AS log_prior
FROM sums"""

SPAM_TELLTALE_WORDS = rf"""
WITH {_CLEAN},
words AS (SELECT DISTINCT message_id, spam_ham = 'spam' AS spam,
                 unnest(regexp_extract_all(lower(message), '[\p{{L}}\p{{N}}_]{{2,}}')) AS word FROM clean),
sizes AS (SELECT count(*) FILTER (WHERE spam_ham = 'spam') AS s, count(*) FILTER (WHERE spam_ham <> 'spam') AS h FROM clean),
counts AS (SELECT word, count(*) FILTER (WHERE spam) AS a, count(*) FILTER (WHERE NOT spam) AS b FROM words GROUP BY word)
SELECT word, a AS n_spam, b AS n_ham,
       CASE WHEN s = 0 OR h = 0 OR a * h = b * s THEN NULL WHEN a * h > b * s THEN 'spam' ELSE 'ham' END AS leans_to,
       CASE WHEN s > 0 AND h > 0 AND a + b < s + h
            THEN (s + h) * pow(a * (h - b) - b * (s - a), 2) / (1.0 * s * h * (a + b) * (s + h - a - b)) END AS chi2
FROM counts, sizes"""
