"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the input tables registered as views
under their own names. They are written directly from the model's formulas,
using the per-bucket conditional ``ln((W + 1) / (T + D))`` rather than the
sparse decomposition the Spark jobs use, so they check the jobs independently.
The tests compare each job with its statement here.
"""

from __future__ import annotations

# Whitespace tokens: runs of characters other than space, tab, LF, VT, FF, CR.
WS = r"'[^ \t\n\x0B\f\r]+'"
# Script-run segmentation (RE2 syntax).
SEG = r"'\p{Han}+|\p{Hiragana}+|[\p{Katakana}\x{30FC}]+|\p{Latin}+|\p{Nd}+|[^ \t\n\x0B\f\r]'"


def _md5_bucket(tok: str, width: int = 1000) -> str:
    return f"((('0x' || substr(md5({tok}), 1, 15))::BIGINT) % {width})::INTEGER"


def _current_labels(where: str = "") -> str:
    return f"""
cur AS (
  SELECT doc_id, label, text FROM (
    SELECT doc_id, label, text, row_number() OVER (
      PARTITION BY doc_id ORDER BY labelled_at DESC, label ASC, text ASC NULLS LAST) AS rn
    FROM labelled_docs WHERE label IS NOT NULL AND labelled_at IS NOT NULL) WHERE rn = 1 {where}
)"""


def _model(train: str, width: int = 1000) -> str:
    """CTEs ``cls, docs, tf, n, kk, idf, w, t, cnt, classes`` over a training
    relation ``train(doc_id, label, toks)``; classes over sorted labels."""
    return f"""
cls AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::BIGINT AS class_id
        FROM (SELECT DISTINCT label FROM {train})),
docs AS (SELECT d.doc_id, k.class_id, d.toks FROM {train} d JOIN cls k USING (label)),
{_model_core(width)}"""


def _model_core(width: int = 1000) -> str:
    """Model CTEs given ``cls(class_id, label)`` and ``docs(doc_id, class_id, toks)``."""
    return f"""
tf AS (SELECT doc_id, class_id, bucket, count(*)::BIGINT AS tf FROM (
         SELECT doc_id, class_id, {_md5_bucket('tok', width)} AS bucket
         FROM (SELECT doc_id, class_id, unnest(toks) AS tok FROM docs)) GROUP BY ALL),
n AS (SELECT count(*)::DOUBLE AS n FROM docs),
kk AS (SELECT count(*)::DOUBLE AS k FROM cls),
idf AS (SELECT bucket, count(*)::BIGINT AS df, ln((n.n + 1.0) / (count(*) + 1.0)) AS idf
        FROM tf, n GROUP BY bucket, n.n),
w AS (SELECT class_id, bucket, sum(tf * idf) AS w FROM tf JOIN idf USING (bucket)
      GROUP BY ALL HAVING sum(tf * idf) > 0),
t AS (SELECT class_id, sum(w) AS t FROM w GROUP BY class_id),
cnt AS (SELECT class_id, count(*)::BIGINT AS n_docs FROM docs GROUP BY class_id),
classes AS (SELECT class_id, label, n_docs,
                   ln((n_docs + 1.0) / (n.n + kk.k)) AS log_prior,
                   -ln(coalesce(t.t, 0) + {width}) AS log_norm,
                   coalesce(t.t, 0) AS t
            FROM cls JOIN cnt USING (class_id) LEFT JOIN t USING (class_id), n, kk)"""


def _scores(queries: str, width: int = 1000, idf_weighted: bool = False) -> str:
    """CTEs ``qtf, scores, best, win, stats`` over ``queries(qid, toks)``."""
    weight = "qtf.tf * coalesce(qi.idf, ln(n.n + 1))" if idf_weighted else "qtf.tf"
    idf_join = "LEFT JOIN idf qi ON qi.bucket = qtf.bucket CROSS JOIN n" if idf_weighted else ""
    return f"""
qtf AS (SELECT qid, bucket, count(*)::BIGINT AS tf FROM (
          SELECT qid, {_md5_bucket('tok', width)} AS bucket
          FROM (SELECT qid, unnest(toks) AS tok FROM {queries})) GROUP BY ALL),
scores AS (
  SELECT q.qid, c.class_id, c.log_prior + coalesce(sum({weight} * ln((coalesce(w.w, 0) + 1) / (c.t + {width}))), 0) AS score
  FROM {queries} q CROSS JOIN classes c
  LEFT JOIN qtf ON qtf.qid = q.qid
  LEFT JOIN w ON w.class_id = c.class_id AND w.bucket = qtf.bucket
  {idf_join}
  GROUP BY q.qid, c.class_id, c.log_prior),
best AS (SELECT qid, max(score) AS m FROM scores GROUP BY qid),
win AS (SELECT s.qid, min(s.class_id) AS class_id FROM scores s JOIN best b USING (qid)
        WHERE s.score >= b.m - 1e-9 * abs(b.m) GROUP BY s.qid),
stats AS (SELECT qid, avg(score) AS mean, stddev_pop(score) AS sd FROM scores GROUP BY qid),
winners AS (SELECT win.qid, win.class_id, s.score AS log_score,
                   CASE WHEN st.sd > 1e-12 * greatest(1, abs(st.mean)) THEN 50 + 10 * (s.score - st.mean) / st.sd END AS standard_score
            FROM win JOIN scores s USING (qid, class_id) JOIN stats st USING (qid))"""


_LABELLED_TRAIN = f"""
train AS (SELECT doc_id, label, regexp_extract_all(coalesce(text, ''), {WS}) AS toks FROM cur)"""

TRAIN_LABELLED_MODEL_SQL = f"""
WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')}
SELECT class_id, label, n_docs, log_prior, log_norm FROM classes"""

_HOLDOUT = f"""
WITH {_current_labels()},
train AS (SELECT doc_id, label, regexp_extract_all(coalesce(text, ''), {WS}) AS toks FROM cur WHERE doc_id % 5 <> 0),
test AS (SELECT doc_id AS qid, label AS true_label, regexp_extract_all(coalesce(text, ''), {WS}) AS toks FROM cur WHERE doc_id % 5 = 0),
{_model('train')}, {_scores('test')},
pred AS (SELECT t.qid, t.true_label, c.label AS predicted FROM test t JOIN winners w USING (qid) JOIN classes c USING (class_id))"""

HOLDOUT_ACCURACY_SQL = _HOLDOUT + """
SELECT count(*)::BIGINT AS n_test, coalesce(sum((true_label = predicted)::INT), 0)::BIGINT AS n_correct,
       CASE WHEN count(*) > 0 THEN sum((true_label = predicted)::INT) / count(*) END AS accuracy
FROM pred"""

CONFUSION_MATRIX_SQL = _HOLDOUT + """
SELECT true_label, predicted AS predicted_label, count(*)::BIGINT AS n FROM pred GROUP BY ALL"""

_UNLABELLED = f"""
unl AS (
  SELECT doc_id AS qid, regexp_extract_all(coalesce(text, ''), {WS}) AS toks FROM (
    SELECT doc_id, text, row_number() OVER (PARTITION BY doc_id ORDER BY labelled_at DESC NULLS LAST, text ASC NULLS LAST) AS rn,
           count(label) OVER (PARTITION BY doc_id) AS n_labels
    FROM labelled_docs) WHERE rn = 1 AND n_labels = 0)"""

CLASSIFY_DOCUMENTS_SQL = f"""
WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')}, {_UNLABELLED}, {_scores('unl')}
SELECT w.qid AS doc_id, w.class_id, c.label, w.log_score, w.standard_score
FROM winners w JOIN classes c USING (class_id)"""

_REQUESTS_WS = f"""
req AS (SELECT request_id AS qid, regexp_extract_all(coalesce(any_value(keywords), ''), {WS}) AS toks
        FROM keyword_requests GROUP BY request_id)"""

_REQUEST_BASE = f"WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')}, {_REQUESTS_WS}, {_scores('req')}"

CLASS_SCORES_SQL = _REQUEST_BASE + """
SELECT s.qid AS request_id, s.class_id, c.label, s.score AS log_score FROM scores s JOIN classes c USING (class_id)"""

STANDARD_SCORES_SQL = _REQUEST_BASE + """
SELECT s.qid AS request_id, s.class_id, s.score AS log_score,
       CASE WHEN st.sd > 1e-12 * greatest(1, abs(st.mean)) THEN 50 + 10 * (s.score - st.mean) / st.sd END AS standard_score
FROM scores s JOIN stats st USING (qid)"""

CLASS_POSTERIORS_SQL = _REQUEST_BASE + """
SELECT s.qid AS request_id, s.class_id,
       exp(s.score - b.m) / sum(exp(s.score - b.m)) OVER (PARTITION BY s.qid) AS posterior
FROM scores s JOIN best b USING (qid)"""

PREDICT_SQL = _REQUEST_BASE + """
SELECT qid AS request_id, class_id, log_score FROM winners"""

DECODE_LABELS_SQL = _REQUEST_BASE + """
SELECT w.qid AS request_id, w.class_id, c.label, 'label: ' || c.label AS answer
FROM winners w JOIN classes c USING (class_id)"""

CLASSIFY_REQUESTS_SQL = _REQUEST_BASE + """,
meta AS (SELECT request_id, min(received_at) AS received_at, min(client_id) AS client_id FROM keyword_requests GROUP BY request_id)
SELECT w.qid AS request_id, m.received_at, m.client_id, c.label, w.log_score
FROM winners w JOIN classes c USING (class_id) JOIN meta m ON m.request_id = w.qid"""

SCORE_DOCUMENTS_SQL = f"""
WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')},
q AS (SELECT doc_id AS qid, label, toks FROM train), {_scores('q')}
SELECT q.qid AS doc_id, q.label, c.label AS predicted, w.log_score, (c.label = q.label) AS agrees
FROM winners w JOIN q USING (qid) JOIN classes c USING (class_id)"""

FIT_IDF_SQL = f"""
WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')},
b AS (SELECT range::INTEGER AS bucket FROM range(1000))
SELECT b.bucket, coalesce(idf.df, 0)::BIGINT AS df, coalesce(idf.idf, ln(n.n + 1)) AS idf
FROM b LEFT JOIN idf USING (bucket), n"""

TFIDF_SQL = f"""
WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')}
SELECT doc_id, bucket, tf, tf * idf AS weight FROM tf JOIN idf USING (bucket)"""

TRAINING_SET_SQL = f"""
WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')},
tw AS (SELECT doc_id, bucket, tf * idf AS weight FROM tf JOIN idf USING (bucket))
SELECT d.doc_id, d.class_id, k.label, tw.bucket, tw.weight
FROM docs d JOIN cls k USING (class_id) LEFT JOIN tw USING (doc_id)"""

FIT_NAIVE_BAYES_SQL = f"""
WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')}
SELECT w.class_id, w.bucket, w.w AS weight, ln((w.w + 1) / (c.t + 1000)) AS log_theta
FROM w JOIN classes c USING (class_id)"""

INSPECT_MODEL_SQL = f"""
WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')},
b AS (SELECT range::INTEGER AS bucket FROM range(1000))
SELECT c.class_id, c.label, b.bucket, c.log_prior, ln((coalesce(w.w, 0) + 1) / (c.t + 1000)) AS log_theta
FROM classes c CROSS JOIN b LEFT JOIN w ON w.class_id = c.class_id AND w.bucket = b.bucket"""

TOP_CLASS_BUCKETS_SQL = f"""
WITH {_current_labels()}, {_LABELLED_TRAIN}, {_model('train')},
r AS (SELECT w.class_id, w.bucket, w.w, row_number() OVER (PARTITION BY w.class_id ORDER BY round(w.w, 9) DESC, w.bucket) AS rank FROM w)
SELECT r.class_id, c.label, r.rank::INTEGER AS rank, r.bucket, r.w AS weight, ln((r.w + 1) / (c.t + 1000)) AS log_theta
FROM r JOIN classes c USING (class_id) WHERE r.rank <= 10"""

_LATEST_TEXTS = """
lt AS (SELECT doc_id, text FROM (
  SELECT doc_id, text, row_number() OVER (PARTITION BY doc_id ORDER BY labelled_at DESC NULLS LAST, text ASC NULLS LAST) AS rn
  FROM labelled_docs) WHERE rn = 1)"""

HASHED_TF_SQL = f"""
WITH {_LATEST_TEXTS}
SELECT doc_id, bucket, count(*)::BIGINT AS tf FROM (
  SELECT doc_id, {_md5_bucket('tok')} AS bucket
  FROM (SELECT doc_id, unnest(regexp_extract_all(coalesce(text, ''), {WS})) AS tok FROM lt)) GROUP BY ALL"""

TOKEN_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_LATEST_TEXTS},
occ AS (SELECT doc_id, unnest(regexp_extract_all(coalesce(text, ''), {WS})) AS token FROM lt)
SELECT token, count(DISTINCT doc_id)::BIGINT AS df, count(*)::BIGINT AS cf FROM occ GROUP BY token"""

LABELED_CORPUS_SQL = f"""
WITH {_current_labels()} SELECT doc_id, label, text FROM cur"""


# ------------------------------------------------------------------ articles

_ARTICLES = """
lines AS (SELECT DISTINCT corpus_file, line_no, line FROM corpus_lines),
valid AS (SELECT corpus_file, line_no, string_split(line, chr(9))[1] AS title,
                 string_split(line, chr(9))[2] AS text
          FROM lines WHERE strpos(line, chr(9)) > 0),
arts AS (SELECT corpus_file, line_no, title, text,
                (row_number() OVER (ORDER BY corpus_file, line_no) - 1)::BIGINT AS class_id FROM valid)"""


def _article_model(tokens: str = f"regexp_extract_all(coalesce(text, ''), {SEG})") -> str:
    return f"""{_ARTICLES},
cls AS (SELECT class_id, title AS label FROM arts),
docs AS (SELECT class_id AS doc_id, class_id, {tokens} AS toks FROM arts),
{_model_core()}"""


_REQUESTS_SEG = f"""
req AS (SELECT request_id AS qid, regexp_extract_all(coalesce(any_value(keywords), ''), {SEG}) AS toks
        FROM keyword_requests GROUP BY request_id)"""

READ_CORPUS_TSV_SQL = f"""
WITH {_ARTICLES} SELECT corpus_file, line_no, title, text FROM valid"""

QUARANTINE_CORPUS_LINES_SQL = """
SELECT DISTINCT corpus_file, line_no, line, 'no_tab' AS reason FROM corpus_lines WHERE strpos(line, chr(9)) = 0"""

ASSIGN_CLASS_IDS_SQL = f"""
WITH {_ARTICLES} SELECT corpus_file, line_no, class_id, title FROM arts"""

DUPLICATE_TITLE_CLASSES_SQL = f"""
WITH {_ARTICLES}
SELECT title, count(*)::BIGINT AS n_classes, list(class_id ORDER BY class_id) AS class_ids
FROM arts GROUP BY title HAVING count(*) >= 2"""

LABEL_STORE_SQL = f"""
WITH {_ARTICLES} SELECT class_id, title FROM arts"""

TOKEN_STORE_SQL = f"""
WITH {_ARTICLES} SELECT class_id, regexp_extract_all(coalesce(text, ''), {SEG}) AS tokens FROM arts"""

SEGMENT_JAPANESE_SQL = f"""
WITH {_ARTICLES},
tk AS (SELECT corpus_file, line_no, regexp_extract_all(coalesce(text, ''), {SEG}) AS toks FROM valid)
SELECT corpus_file, line_no, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS token FROM tk"""

TRAIN_ARTICLE_MODEL_SQL = f"""
WITH {_article_model()}
SELECT c.class_id, c.label AS title, len(d.toks)::BIGINT AS n_tokens, c.log_prior, c.log_norm
FROM classes c JOIN docs d ON d.class_id = c.class_id"""

BUCKET_COLLISIONS_SQL = f"""
WITH {_ARTICLES},
occ AS (SELECT unnest(regexp_extract_all(coalesce(text, ''), {SEG})) AS token FROM valid),
pt AS (SELECT token, count(*) AS n FROM occ GROUP BY token),
pb AS (SELECT {_md5_bucket('token')} AS bucket, count(*) AS d, sum(n) AS o FROM pt GROUP BY ALL),
b AS (SELECT range::INTEGER AS bucket FROM range(1000))
SELECT b.bucket, coalesce(pb.d, 0)::BIGINT AS distinct_tokens, coalesce(pb.o, 0)::BIGINT AS occurrences
FROM b LEFT JOIN pb USING (bucket)"""

SEARCH_ARTICLES_SQL = f"""
WITH {_article_model()}, {_REQUESTS_SEG}, {_scores('req')}
SELECT w.qid AS request_id, w.class_id, c.label AS title, w.log_score, w.standard_score
FROM winners w JOIN classes c USING (class_id)"""

TOP_K_ARTICLES_SQL = f"""
WITH {_article_model()}, {_REQUESTS_SEG}, {_scores('req')},
r AS (SELECT qid, class_id, score, row_number() OVER (PARTITION BY qid ORDER BY score DESC, class_id) AS rank FROM scores)
SELECT r.qid AS request_id, r.rank::INTEGER AS rank, r.class_id, c.label AS title, r.score AS log_score
FROM r JOIN classes c USING (class_id) WHERE r.rank <= 5"""

SEARCH_SELF_RETRIEVAL_SQL = f"""
WITH {_article_model()},
q AS (SELECT class_id AS qid, toks[1:8] AS toks FROM docs WHERE class_id % 20 = 0), {_scores('q')}
SELECT qid AS class_id, class_id AS winner_class_id, (qid = class_id) AS hit FROM win"""


IDF_WEIGHTED_QUERY_SEARCH_SQL = f"""
WITH {_article_model()}, {_REQUESTS_SEG}, {_scores('req', idf_weighted=True)}
SELECT w.qid AS request_id, w.class_id, c.label AS title, w.log_score, w.standard_score
FROM winners w JOIN classes c USING (class_id)"""

# ------------------------------------------------------------------ texts and requests

FLATTEN_TEXT_SQL = """
SELECT DISTINCT doc_id, text, replace(text, chr(10), '') AS flat, replace(text, chr(10), ' ') AS flat_spaced
FROM labelled_docs WHERE text IS NOT NULL"""

_DISTINCT_REQUESTS = """
dr AS (SELECT request_id, any_value(keywords) AS kw FROM keyword_requests GROUP BY request_id)"""

TOKENIZE_WHITESPACE_SQL = f"""
WITH {_DISTINCT_REQUESTS},
t AS (SELECT request_id, regexp_extract_all(kw, {WS}) AS toks FROM dr WHERE kw IS NOT NULL)
SELECT request_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS token FROM t"""

TOKENIZE_DELIMITED_SQL = f"""
WITH {_DISTINCT_REQUESTS},
t AS (SELECT request_id, string_split(kw, ' ') AS toks FROM dr WHERE kw IS NOT NULL)
SELECT request_id, (generate_subscripts(toks, 1) - 1)::INTEGER AS position, unnest(toks) AS token FROM t"""

QUERY_TF_SQL = f"""
WITH {_DISTINCT_REQUESTS},
t AS (SELECT request_id, regexp_extract_all(coalesce(kw, ''), {SEG}) AS toks FROM dr),
b AS (SELECT request_id, {_md5_bucket('tok')} AS bucket FROM (SELECT request_id, unnest(toks) AS tok FROM t))
SELECT b.request_id, b.bucket, count(*)::BIGINT AS tf, any_value(len(t.toks))::BIGINT AS n_tokens
FROM b JOIN t USING (request_id) GROUP BY b.request_id, b.bucket"""

# ------------------------------------------------------------------ shared documents

PREDICT_LANGUAGE_HOLDOUT_SQL = f"""
WITH train AS (SELECT doc_id, lang AS label, regexp_extract_all(coalesce(text, ''), {WS}) AS toks
               FROM documents WHERE doc_id % 5 <> 0 AND lang IS NOT NULL),
test AS (SELECT doc_id AS qid, regexp_extract_all(coalesce(text, ''), {WS}) AS toks FROM documents WHERE doc_id % 5 = 0),
{_model('train')}, {_scores('test')}
SELECT w.qid AS doc_id, c.label, w.log_score, w.standard_score FROM winners w JOIN classes c USING (class_id)"""

QUALITY_CLASSIFIER_HOLDOUT_SQL = f"""
WITH lab AS (SELECT d.doc_id, CAST(l.quality AS VARCHAR) AS label, d.text FROM documents d JOIN labels l USING (doc_id)
             WHERE l.quality IS NOT NULL),
train AS (SELECT doc_id, label, regexp_extract_all(coalesce(text, ''), {WS}) AS toks FROM lab WHERE doc_id % 5 <> 0),
test AS (SELECT doc_id AS qid, label AS quality, regexp_extract_all(coalesce(text, ''), {WS}) AS toks FROM lab WHERE doc_id % 5 = 0),
{_model('train')}, {_scores('test')}
SELECT t.qid AS doc_id, t.quality, c.label AS predicted, (c.label = t.quality) AS correct
FROM winners w JOIN classes c USING (class_id) JOIN test t USING (qid)"""

SEARCH_BENCHMARK_ITEMS_SQL = f"""
WITH arts AS (SELECT doc_id, text, (row_number() OVER (ORDER BY doc_id) - 1)::BIGINT AS class_id FROM documents),
cls AS (SELECT class_id, doc_id AS label FROM arts),
docs AS (SELECT class_id AS doc_id, class_id, regexp_extract_all(coalesce(text, ''), {WS}) AS toks FROM arts),
{_model_core()},
items AS (SELECT item_id AS qid, regexp_extract_all(coalesce(text, ''), {WS}) AS toks FROM benchmark),
{_scores('items')}
SELECT w.qid AS item_id, c.label AS doc_id, w.log_score, w.standard_score FROM winners w JOIN classes c USING (class_id)"""
