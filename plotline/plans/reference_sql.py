"""Reference SQL (DuckDB dialect) stating what the text jobs return.

Each constant is a complete query over the catalogue tables registered as
views under their table names.  The tests run them in DuckDB and compare the
rows with the Spark jobs; they state the same rules independently of the
Spark code path (window numbering instead of range-partitioned numbering, list
lambdas instead of exploded joins).
"""

from __future__ import annotations

# Newest row per hit, and the film record of each current hit: a parsed JSON
# body with its search-hit envelope removed (NULL when the body is not JSON).
_RECORDS = r"""
current AS (
  SELECT hit_id, version, body FROM (
    SELECT hit_id, version, body,
           row_number() OVER (PARTITION BY hit_id ORDER BY version DESC) AS rn
    FROM movie_hits) WHERE rn = 1),
records AS (
  SELECT hit_id, version,
         CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT'
                   AND json_exists(body, '$._source') THEN json_extract(body, '$._source')
              WHEN json_valid(body) THEN body::JSON END AS rec
  FROM current)"""

# A JSON value that is a whole number fitting 32 bits, as INTEGER.
_INT_ID = r"""CASE WHEN json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')
                   AND TRY_CAST(rec->>'$.id' AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(rec->>'$.id' AS INTEGER) END"""

# Documents: current films whose record holds overview as a JSON string.
_DOCS = r"""
docs AS (
  SELECT hit_id, """ + _INT_ID + r""" AS movie_id, rec->>'$.overview' AS overview, rec
  FROM records
  WHERE json_type(rec) = 'OBJECT' AND json_type(rec, '$.overview') = 'VARCHAR')"""

# Bags: lower-cased, split at the six whitespace characters, pieces longer than
# three characters made only of letters at or below U+FFFF.
_BAGS = r"""
bags AS (
  SELECT hit_id, list_filter(regexp_split_to_array(lower(overview), '[ \t\n\x0B\f\r]'),
           lambda t: length(t) > 3 AND regexp_full_match(t, '\p{L}+')
                     AND NOT regexp_matches(t, '[\x{10000}-\x{10FFFF}]')) AS tokens
  FROM docs),
tokens AS (SELECT hit_id, unnest(tokens) AS term FROM bags),
doc_terms AS (SELECT DISTINCT hit_id, term FROM tokens)"""

# Word lists, lemmas and the numbered vocabulary.
_VOCAB = r"""
stop AS (SELECT DISTINCT stopwords AS term FROM stopword_list WHERE stopwords IS NOT NULL),
names AS (SELECT DISTINCT lower(firstname) AS term FROM first_name_list
          WHERE firstname IS NOT NULL AND length(lower(firstname)) > 2),
lemma_table AS (SELECT term, min(lemma) AS lemma FROM lemma_forms
                WHERE term IS NOT NULL AND lemma IS NOT NULL GROUP BY term),
token_counts AS (SELECT term, count(*) AS n FROM tokens GROUP BY term),
lemmas AS (SELECT c.term, coalesce(l.lemma, c.term) AS lemma
           FROM token_counts c LEFT JOIN lemma_table l USING (term)),
lemma_counts AS (SELECT l.lemma, sum(c.n)::BIGINT AS n
                 FROM token_counts c JOIN lemmas l USING (term) GROUP BY l.lemma),
candidates AS (SELECT lemma AS term, n FROM lemma_counts
               WHERE lemma NOT IN (SELECT term FROM stop) AND lemma NOT IN (SELECT term FROM names)),
vocab AS (SELECT (row_number() OVER (ORDER BY n DESC, term) - 1)::INTEGER AS term_id, term, n
          FROM candidates),
n_docs AS (SELECT count(*) AS n_docs FROM bags),
dfs AS (SELECT term, count(*) AS df FROM doc_terms WHERE term IN (SELECT term FROM vocab) GROUP BY term),
idf AS (SELECT term, df, ln((SELECT n_docs FROM n_docs)::DOUBLE / df) AS idf FROM dfs),
tf AS (SELECT t.hit_id, t.term, count(*) AS n, len(b.tokens)::BIGINT AS n_tokens,
              count(*)::DOUBLE / len(b.tokens) AS tf
       FROM tokens t JOIN bags b USING (hit_id)
       WHERE t.term IN (SELECT term FROM vocab)
       GROUP BY t.hit_id, t.term, len(b.tokens)),
weights AS (SELECT hit_id, term, tf, idf, tf * idf AS tf_idf FROM tf JOIN idf USING (term)),
doc_index AS (SELECT hit_id, (row_number() OVER (ORDER BY hit_id) - 1)::BIGINT AS doc_index FROM docs),
width AS (SELECT count(*)::INTEGER AS n_terms FROM vocab)"""

_WITH_DOCS = "WITH " + _RECORDS + "," + _DOCS + "\n"
_WITH_BAGS = _WITH_DOCS.rstrip() + "," + _BAGS + "\n"
_WITH_VOCAB = _WITH_BAGS.rstrip() + "," + _VOCAB + "\n"

CURRENT_MOVIE_HITS = r"""
WITH per_version AS (
  SELECT hit_id, version, count(*) AS n_copies, any_value(index_name) AS index_name,
         any_value(exported_at) AS exported_at, any_value(body) AS body
  FROM movie_hits GROUP BY hit_id, version),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY hit_id) AS n_versions,
         row_number() OVER (PARTITION BY hit_id ORDER BY version DESC) AS rn
  FROM per_version)
SELECT hit_id, index_name, version, exported_at, body, n_copies, n_versions FROM ranked WHERE rn = 1
"""

SELECT_SYNOPSES = _WITH_DOCS + "SELECT hit_id, movie_id, overview FROM docs"

TOKENIZE_SYNOPSES = _WITH_BAGS + "SELECT hit_id, tokens, len(tokens)::INTEGER AS n_tokens FROM bags"

CORPUS_SIZE = _WITH_BAGS + r"""
SELECT count(*)::BIGINT AS n_docs, count(*) FILTER (WHERE len(tokens) = 0)::BIGINT AS n_empty,
       coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens FROM bags"""

CORPUS_PROFILE_BY_LANGUAGE = _WITH_BAGS + r""",
lang AS (
  SELECT d.hit_id, CASE WHEN json_type(d.rec, '$.original_language') = 'VARCHAR'
                        THEN d.rec->>'$.original_language' END AS original_language
  FROM docs d),
per_doc AS (SELECT l.original_language, b.tokens FROM bags b JOIN lang l USING (hit_id))
SELECT original_language, count(*)::BIGINT AS n_docs,
       count(*) FILTER (WHERE len(tokens) = 0)::BIGINT AS n_empty,
       coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,
       (SELECT count(DISTINCT t) FROM (SELECT unnest(p2.tokens) AS t FROM per_doc p2
         WHERE p2.original_language IS NOT DISTINCT FROM p.original_language))::BIGINT AS n_distinct
FROM per_doc p GROUP BY original_language"""

LOAD_STOPWORDS = "SELECT DISTINCT stopwords AS stopword FROM stopword_list WHERE stopwords IS NOT NULL"

LOAD_FIRST_NAMES = r"""
SELECT DISTINCT lower(firstname) AS first_name FROM first_name_list
WHERE firstname IS NOT NULL AND length(lower(firstname)) > 2"""

LEMMATIZE_TERMS = _WITH_VOCAB + "SELECT term, lemma FROM lemmas"

LEMMA_COUNTS = _WITH_VOCAB + "SELECT lemma, n FROM lemma_counts"

BUILD_VOCABULARY = _WITH_VOCAB + "SELECT term_id, term, n FROM vocab"

CAPPED_VOCABULARY = _WITH_VOCAB + r"""
SELECT (row_number() OVER (ORDER BY n DESC, term) - 1)::INTEGER AS term_id, term, n
FROM (SELECT term, n FROM vocab WHERE n >= 5 ORDER BY n DESC, term LIMIT 50000)"""

INDEX_DOCUMENTS = _WITH_DOCS + r"""
SELECT hit_id, (row_number() OVER (ORDER BY hit_id) - 1)::BIGINT AS doc_index FROM docs"""

DOCUMENT_VECTORS = _WITH_VOCAB + r"""
SELECT d.hit_id, i.doc_index, v.term_id, 1.0::DOUBLE AS value, w.n_terms
FROM doc_terms d JOIN vocab v USING (term) JOIN doc_index i USING (hit_id), width w"""

DOCUMENT_COUNT_VECTORS = _WITH_VOCAB + r"""
SELECT t.hit_id, i.doc_index, v.term_id, count(*)::DOUBLE AS value, w.n_terms
FROM tokens t JOIN vocab v USING (term) JOIN doc_index i USING (hit_id), width w
GROUP BY t.hit_id, i.doc_index, v.term_id, w.n_terms"""

LEMMA_MATCH_VECTORS = _WITH_VOCAB + r"""
SELECT DISTINCT d.hit_id, i.doc_index, v.term_id, 1.0::DOUBLE AS value, w.n_terms
FROM doc_terms d JOIN lemmas l USING (term) JOIN vocab v ON v.term = l.lemma
JOIN doc_index i USING (hit_id), width w"""

DOCUMENT_FREQUENCY = _WITH_VOCAB + "SELECT term, df FROM dfs"

INVERSE_DOCUMENT_FREQUENCY = _WITH_VOCAB + "SELECT term, df, idf FROM idf"

TERM_FREQUENCY = _WITH_VOCAB + "SELECT hit_id, term, n, n_tokens, tf FROM tf"

MOVIE_TERM_WEIGHTS = _WITH_VOCAB + "SELECT hit_id, term, tf, idf, tf_idf FROM weights"

RANK_TERMS_BY_IDF = _WITH_VOCAB + r"""
SELECT row_number() OVER (ORDER BY idf DESC, term)::BIGINT AS rank, term, idf FROM idf"""

TOP_KEYWORDS_PER_MOVIE = _WITH_VOCAB + r"""
SELECT hit_id, rank::INTEGER AS rank, term, tf_idf FROM (
  SELECT hit_id, term, tf_idf,
         row_number() OVER (PARTITION BY hit_id ORDER BY tf_idf DESC, term) AS rank
  FROM weights) WHERE rank <= 5"""

SEARCH_SYNOPSES = _WITH_VOCAB + r"""
SELECT row_number() OVER (ORDER BY score DESC, hit_id)::INTEGER AS rank, hit_id, score, n_matched
FROM (SELECT hit_id, sum(tf_idf) AS score, count(*)::INTEGER AS n_matched FROM weights
      WHERE term IN ('dragon', 'castle', 'knight', 'sword') GROUP BY hit_id HAVING sum(tf_idf) > 0)
ORDER BY score DESC, hit_id LIMIT 20"""

STOPWORD_CANDIDATES = _WITH_BAGS + r""",
all_df AS (SELECT term, count(*) AS df FROM doc_terms GROUP BY term)
SELECT term, df, df::DOUBLE / (SELECT count(*) FROM bags) AS share FROM all_df
WHERE df >= 0.2 * (SELECT count(*) FROM bags)
  AND term NOT IN (SELECT stopwords FROM stopword_list WHERE stopwords IS NOT NULL)"""

TERM_POSTINGS = _WITH_VOCAB + r""",
positioned AS (
  SELECT hit_id, unnest(tokens) AS term, unnest(range(len(tokens)))::INTEGER AS position FROM bags)
SELECT term, hit_id, list_sort(list(position)) AS positions, count(*)::INTEGER AS n
FROM positioned WHERE term IN (SELECT term FROM vocab) GROUP BY term, hit_id"""

TERM_COOCCURRENCE_PMI = _WITH_VOCAB + r""",
held AS (SELECT hit_id, term FROM doc_terms WHERE term IN (SELECT term FROM vocab)),
pairs AS (SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_ab
          FROM held a JOIN held b ON a.hit_id = b.hit_id AND a.term < b.term
          GROUP BY a.term, b.term HAVING count(*) >= 20)
SELECT p.term_a, p.term_b, p.n_ab,
       ln(p.n_ab * (SELECT n_docs FROM n_docs)::DOUBLE / (da.df * db.df)) AS pmi
FROM pairs p JOIN dfs da ON da.term = p.term_a JOIN dfs db ON db.term = p.term_b"""

VOCABULARY_BY_RELEASE_DECADE = _WITH_VOCAB + r""",
dated AS (
  SELECT b.hit_id, b.tokens,
         CASE WHEN json_type(d.rec, '$.release_date') = 'VARCHAR'
                   AND regexp_full_match(left(d.rec->>'$.release_date', 4), '[0-9]{4}')
              THEN CAST(left(d.rec->>'$.release_date', 4) AS INTEGER) END AS year
  FROM bags b JOIN docs d USING (hit_id)),
by_decade AS (SELECT hit_id, tokens, (year - year % 10)::INTEGER AS decade FROM dated WHERE year IS NOT NULL),
used AS (SELECT DISTINCT decade, term FROM (SELECT decade, unnest(tokens) AS term FROM by_decade)
         WHERE term IN (SELECT term FROM vocab)),
first_used AS (SELECT term, min(decade) AS first_decade FROM used GROUP BY term),
counts AS (SELECT decade, count(*)::BIGINT AS n_docs, sum(len(tokens))::BIGINT AS n_tokens
           FROM by_decade GROUP BY decade),
terms AS (SELECT u.decade, count(*)::BIGINT AS n_terms,
                 count(*) FILTER (WHERE u.decade = f.first_decade)::BIGINT AS n_new_terms
          FROM used u JOIN first_used f USING (term) GROUP BY u.decade)
SELECT c.decade, c.n_docs, c.n_tokens, coalesce(t.n_terms, 0)::BIGINT AS n_terms,
       coalesce(t.n_new_terms, 0)::BIGINT AS n_new_terms
FROM counts c LEFT JOIN terms t USING (decade)"""

EXACT_DUPLICATE_SYNOPSES = _WITH_DOCS + r""",
groups AS (SELECT overview, min(hit_id) AS group_id, count(*) AS group_size FROM docs
           WHERE length(overview) > 0 GROUP BY overview HAVING count(*) >= 2)
SELECT d.hit_id, g.group_id, g.group_size FROM docs d JOIN groups g USING (overview)"""

HEAVY_TERMS = _WITH_BAGS + r"""
SELECT term, count(*) AS est_count FROM tokens GROUP BY term
HAVING count(*) >= 0.005 * (SELECT sum(len(tokens)) FROM bags)"""

# Changes of the feed, one row per change id (repeated rows are copies).
_CHANGES = r"""
changes AS (SELECT DISTINCT change_id, hit_id, op, version, op_time, logged_at, body FROM movie_edits)"""

DEDUPE_CHANGE_FEED = "WITH " + _CHANGES + r"""
SELECT change_id, hit_id, op, version, op_time, logged_at, body FROM changes"""

HOURLY_CHANGE_COUNTS = "WITH " + _CHANGES + r"""
SELECT date_trunc('hour', op_time) AS window_start, op, count(*) AS n_changes,
       count(DISTINCT hit_id) AS n_hits
FROM changes GROUP BY date_trunc('hour', op_time), op"""

LATE_CHANGE_REPORT = "WITH " + _CHANGES + r""",
versions AS (SELECT hit_id, max(version) AS max_version FROM movie_hits GROUP BY hit_id)
SELECT c.change_id, c.hit_id, c.op, c.op_time, c.logged_at,
       floor((epoch_us(c.logged_at) - epoch_us(c.op_time)) / 1000000)::BIGINT AS delay_seconds,
       coalesce(c.version <= v.max_version, false) AS is_stale
FROM changes c LEFT JOIN versions v USING (hit_id)
WHERE epoch_us(c.logged_at) - epoch_us(c.op_time) > 3600000000"""

EDIT_ACTIVITY_PER_MOVIE = "WITH " + _CHANGES + r""",
per_hit AS (
  SELECT hit_id, count(*) FILTER (WHERE op = 'index') AS n_index,
         count(*) FILTER (WHERE op = 'update') AS n_update,
         count(*) FILTER (WHERE op = 'delete') AS n_delete,
         min(op_time) AS first_op_time, max(op_time) AS last_op_time
  FROM changes GROUP BY hit_id)
SELECT p.*, p.hit_id IN (SELECT hit_id FROM movie_hits) AS in_export FROM per_hit p"""

# Cast records whose payload is an object with role and name as JSON strings
# and facebookLikes as a whole number that fits 32 bits.
_TYPED_CAST = r"""
typed_cast AS (
  SELECT record_id, hit_id, payload->>'$.role' AS role, payload->>'$.name' AS name,
         CAST(payload->>'$.facebookLikes' AS INTEGER) AS facebook_likes
  FROM cast_maps
  WHERE CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN
          json_type(payload, '$.role') = 'VARCHAR' AND json_type(payload, '$.name') = 'VARCHAR'
          AND json_type(payload, '$.facebookLikes') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(payload->>'$.facebookLikes' AS BIGINT) BETWEEN -2147483648 AND 2147483647
        ELSE false END)"""

CONFORM_CAST_MAPS = "WITH " + _TYPED_CAST + r"""
SELECT record_id, hit_id, role, name, facebook_likes FROM typed_cast"""

CREDIT_LIKES_BY_ROLE = "WITH " + _TYPED_CAST + r"""
SELECT role, count(*) AS n_records, count(DISTINCT hit_id) AS n_hits,
       sum(facebook_likes)::BIGINT AS total_likes, max(facebook_likes) AS max_likes
FROM typed_cast GROUP BY role"""

# Cast elements of current hits: objects in a movieStats.casting array, with a
# JSON string name; role kept when it is a JSON string.
_CREDITS = r""",
elements AS (
  SELECT hit_id, unnest(json_extract(rec, '$.movieStats.casting[*]')) AS el FROM records
  WHERE json_type(rec) = 'OBJECT' AND json_type(rec, '$.movieStats') = 'OBJECT'
    AND json_type(rec, '$.movieStats.casting') = 'ARRAY'),
credits AS (
  SELECT hit_id, el->>'$.name' AS name,
         CASE WHEN json_type(el, '$.role') = 'VARCHAR' THEN el->>'$.role' END AS role
  FROM elements WHERE json_type(el) = 'OBJECT' AND json_type(el, '$.name') = 'VARCHAR')"""

CAST_APPEARANCES = "WITH " + _RECORDS + _CREDITS + r"""
SELECT name, count(DISTINCT hit_id) AS n_movies, count(*) AS n_credits,
       coalesce(list_sort(list(DISTINCT role) FILTER (WHERE role IS NOT NULL)), []) AS roles
FROM credits GROUP BY name"""

FIRST_NAMES_FROM_CASTING = "WITH " + _RECORDS + _CREDITS + r""",
names AS (SELECT DISTINCT lower(firstname) AS first_name FROM first_name_list
          WHERE firstname IS NOT NULL AND length(lower(firstname)) > 2),
derived AS (SELECT hit_id, lower(split_part(name, ' ', 1)) AS first_name FROM credits)
SELECT d.first_name, count(DISTINCT d.hit_id) AS n_movies,
       d.first_name IN (SELECT first_name FROM names) AS in_list
FROM derived d WHERE length(d.first_name) > 2 GROUP BY d.first_name"""

# Stand-in topic weights: document i (by hit_id order) goes to topic i mod 8.
_STANDIN = r""",
standin_counts AS (
  SELECT (i.doc_index % 8)::INTEGER AS topic, v.term_id, count(*) AS n
  FROM tokens t JOIN doc_index i USING (hit_id) JOIN vocab v USING (term)
  GROUP BY (i.doc_index % 8), v.term_id),
standin AS (
  SELECT topic, term_id, n::DOUBLE / sum(n) OVER (PARTITION BY topic) AS score FROM standin_counts),
standin_top AS (
  SELECT topic, rank::INTEGER AS rank, term_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY score DESC, term_id) AS rank FROM standin)
  WHERE rank <= 10),
labelled AS (SELECT s.topic, s.rank, s.term_id, v.term AS label, s.score
             FROM standin_top s JOIN vocab v USING (term_id))"""

TOP_TOPIC_TERMS = _WITH_VOCAB.rstrip() + _STANDIN + "\nSELECT topic, rank, term_id, score FROM standin_top"

LABEL_TOPIC_TERMS = _WITH_VOCAB.rstrip() + _STANDIN + "\nSELECT topic, rank, term_id, label, score FROM labelled"

TOPIC_REPORT = _WITH_VOCAB.rstrip() + _STANDIN + r"""
SELECT (topic + 1)::VARCHAR AS id,
       list(struct_pack(id := term_id::VARCHAR, label := label, score := score) ORDER BY rank) AS terms
FROM labelled GROUP BY topic"""

TOPIC_CHART_SERIES = _WITH_VOCAB.rstrip() + _STANDIN + r"""
SELECT (dense_rank() OVER (ORDER BY topic DESC) - 1)::INTEGER AS chart_order,
       'Topic ' || (topic + 1)::VARCHAR AS legend, (rank - 1)::INTEGER AS position, label, score
FROM labelled"""

# Distinct genres of a document, when its genres value is an array of JSON strings.
GENRE_SIGNATURE_TERMS = _WITH_VOCAB + r""",
doc_genres AS (
  SELECT DISTINCT hit_id, unnest(json_extract_string(rec, '$.genres[*]')) AS genre FROM docs
  WHERE json_type(rec, '$.genres') = 'ARRAY'
    AND list_bool_and(list_transform(json_extract(rec, '$.genres[*]'), lambda x: json_type(x) = 'VARCHAR'))),
genre_docs AS (SELECT genre, count(*) AS n_docs FROM doc_genres GROUP BY genre),
scores AS (
  SELECT g.genre, w.term, sum(w.tf_idf) / any_value(n.n_docs) AS score, any_value(n.n_docs) AS n_docs
  FROM weights w JOIN doc_genres g USING (hit_id) JOIN genre_docs n USING (genre)
  GROUP BY g.genre, w.term)
SELECT genre, rank::INTEGER AS rank, term, score, n_docs FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC, term) AS rank FROM scores)
WHERE rank <= 10"""

# Films with a known budget and revenue; a null genre or decade stands for all of them.
BOX_OFFICE_BY_GENRE_AND_DECADE = "WITH " + _RECORDS + r""",
films AS (
  SELECT hit_id, CAST(rec->>'$.budget' AS DOUBLE) AS budget, CAST(rec->>'$.revenue' AS BIGINT) AS revenue,
         CASE WHEN json_type(rec, '$.release_date') = 'VARCHAR'
                   AND regexp_full_match(left(rec->>'$.release_date', 4), '[0-9]{4}')
              THEN CAST(left(rec->>'$.release_date', 4) AS INTEGER) // 10 * 10 END AS decade,
         CASE WHEN json_type(rec, '$.genres') = 'ARRAY'
                   AND list_bool_and(list_transform(json_extract(rec, '$.genres[*]'), lambda x: json_type(x) = 'VARCHAR'))
              THEN json_extract_string(rec, '$.genres[*]') END AS genres
  FROM records
  WHERE json_type(rec) = 'OBJECT' AND json_type(rec, '$.budget') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(rec, '$.revenue') IN ('BIGINT', 'UBIGINT')),
known AS (SELECT * FROM films WHERE budget > 0 AND revenue > 0),
by_genre AS (SELECT DISTINCT hit_id, budget, revenue, decade, unnest(genres) AS genre FROM known),
cells AS (
  SELECT genre, decade, budget, revenue FROM by_genre WHERE decade IS NOT NULL
  UNION ALL SELECT genre, NULL, budget, revenue FROM by_genre
  UNION ALL SELECT NULL, decade, budget, revenue FROM known WHERE decade IS NOT NULL
  UNION ALL SELECT NULL, NULL, budget, revenue FROM known)
SELECT genre, decade, count(*) AS n_movies, sum(budget) AS total_budget, sum(revenue)::BIGINT AS total_revenue,
       sum(revenue) / sum(budget) AS revenue_ratio
FROM cells GROUP BY genre, decade"""

KEYWORD_TAG_AGREEMENT = _WITH_VOCAB + r""",
keywords AS (
  SELECT hit_id, list_distinct(list_transform(json_extract_string(rec, '$.movieStats.plotKeywords[*]'),
                                              lambda x: lower(x))) AS keywords
  FROM docs
  WHERE json_type(rec, '$.movieStats') = 'OBJECT' AND json_type(rec, '$.movieStats.plotKeywords') = 'ARRAY'
    AND list_bool_and(list_transform(json_extract(rec, '$.movieStats.plotKeywords[*]'),
                                     lambda x: json_type(x) = 'VARCHAR'))),
top_terms AS (
  SELECT hit_id, list(term) AS top_terms FROM (
    SELECT hit_id, term, row_number() OVER (PARTITION BY hit_id ORDER BY tf_idf DESC, term) AS rank
    FROM weights) WHERE rank <= 10 GROUP BY hit_id)
SELECT k.hit_id, len(k.keywords)::INTEGER AS n_keywords, len(t.top_terms)::INTEGER AS n_top,
       len(list_intersect(k.keywords, t.top_terms))::INTEGER AS n_agree,
       len(list_intersect(k.keywords, t.top_terms))::DOUBLE / len(t.top_terms) AS precision
FROM keywords k JOIN top_terms t USING (hit_id) WHERE len(k.keywords) > 0"""
