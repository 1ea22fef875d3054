"""Reference SQL (DuckDB dialect) stating what the jobs return, for testing.

Each ``*_SQL`` constant is a complete query over views named after the tables
(corpus, accounts, statuses, fetch_attempts, lexicon, class_models) with the
jobs' default parameters.  They are written independently of the Spark code
and used by the test-suite to compare results.
"""

from __future__ import annotations

from typewise.functions.text import TOKEN_PATTERN
from typewise.schema import FEATURES, MAX_STATUS_ID, TIMELINE_SIZE

TRAIN = "train_de.json"
GOLD = "gold_de.json"
BATCH = "batch_2020_09.json"
MODEL = "de_2020_full"
OTHER_MODEL = "de_2020_small"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _r5(x: str) -> str:
    return f"round_even(({x}) * 100000.0, 0) / 100000.0"


# Requested authors of every file, and current profiles and posts.
BASE_CTES = rf"""
parsed AS (
  SELECT source_file, entry_key,
         regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS uid_text,
         CASE WHEN regexp_full_match(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), '-?[0-9]{{1,19}}')
              THEN TRY_CAST(regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS user_id,
         upper(regexp_replace(mbti, '^\s+|\s+$', '', 'g')) AS mbti,
         mbti IS NOT NULL AND NOT coalesce(regexp_full_match(upper(regexp_replace(mbti, '^\s+|\s+$', '', 'g')),
                                                             '[EI][NS][FT][JP]'), false) AS bad_label
  FROM corpus),
listed AS (
  SELECT source_file, user_id, min(mbti) AS lo, max(mbti) AS hi
  FROM parsed WHERE user_id IS NOT NULL AND NOT bad_label GROUP BY source_file, user_id),
requested AS (
  SELECT source_file, user_id, hi AS mbti FROM listed WHERE lo IS NULL OR lo = hi),
profiles AS (
  SELECT id AS user_id, screen_name, description, followers_count, friends_count, verified, url,
         protected, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM accounts)
  WHERE rn = 1),
posts AS (
  SELECT id AS post_id, "user".id AS user_id, created_at, text,
         CAST(coalesce(len(entities.hashtags), 0) AS INTEGER) AS hashtags_count,
         CAST(coalesce(len(entities.user_mentions), 0) AS INTEGER) AS mentions_count,
         CAST(coalesce(favorite_count, 0) AS BIGINT) AS fav_count,
         CAST(coalesce(retweet_count, 0) AS BIGINT) AS rt_count,
         entities.media IS NOT NULL AS has_media,
         coalesce(len(entities.urls) > 0, false) AS has_url,
         coalesce(in_reply_to_status_id <> 0, false) AS is_reply,
         retweeted_status IS NOT NULL AS is_repost, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM statuses)
  WHERE rn = 1)"""


def _timeline_ctes(files: str) -> str:
    """CTEs req, pub, latest, tl for the requested authors selected by ``files`` (a SQL predicate)."""
    return f"""
req AS (SELECT DISTINCT user_id, mbti FROM requested WHERE {files}),
pub AS (SELECT r.user_id, r.mbti FROM req r JOIN profiles p USING (user_id)
        WHERE NOT coalesce(p.protected, false)),
latest AS (
  SELECT * FROM (
    SELECT p.*, row_number() OVER (PARTITION BY p.user_id ORDER BY p.post_id DESC) AS rank
    FROM posts p WHERE p.post_id <= {MAX_STATUS_ID} AND p.user_id IN (SELECT user_id FROM pub))
  WHERE rank <= {TIMELINE_SIZE}),
tl AS (SELECT user_id, post_id, text, hashtags_count, mentions_count, fav_count, rt_count, has_media,
              has_url, is_reply FROM latest WHERE NOT is_repost)"""


_PATTERN = _q(TOKEN_PATTERN)

ANNOTATION_CTES = rf"""
tok AS (
  SELECT user_id, post_id, unnest(t) AS token, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS idx
  FROM (SELECT user_id, post_id, regexp_extract_all(text, {_PATTERN}) AS t FROM tl)),
cls AS (
  SELECT *,
    CASE WHEN regexp_full_match(token, '\p{{L}}+') THEN 'alpha'
         WHEN regexp_full_match(token, '\p{{P}}+') THEN
           CASE WHEN token = '?' THEN 'question' WHEN token = '!' THEN 'exclamation'
                WHEN length(token) > 1 AND contains(token, ':') THEN 'emoticon' ELSE 'punct' END
         WHEN regexp_full_match(replace(replace(regexp_replace(token, '^[+\-±~]', ''), '.', ''), ',', ''),
                                '\p{{Nd}}+(/\p{{Nd}}+)?') THEN 'number'
         WHEN regexp_matches(token, '[^\x00-\x7F]') THEN 'special'
         ELSE 'other' END AS class,
    regexp_full_match(token, '[.!?]+') AS term
  FROM tok),
lex AS (
  SELECT word, min(lemma) AS lemma, min(pos) AS pos, min(ent_type) AS ent_type
  FROM lexicon WHERE word IS NOT NULL GROUP BY word),
looked AS (
  SELECT c.*, coalesce(l.lemma, lower(c.token)) AS lemma, coalesce(l.pos, 'X') AS pos,
         l.ent_type AS ent_type
  FROM cls c LEFT JOIN lex l ON l.word = lower(c.token)),
starts AS (
  SELECT *,
    CASE WHEN idx = 0 THEN 1
         WHEN NOT term AND coalesce(lag(term) OVER (PARTITION BY post_id ORDER BY idx), false) THEN 1
         ELSE 0 END AS s_start,
    coalesce(ent_type IS NOT NULL AND (lag(ent_type) OVER (PARTITION BY post_id ORDER BY idx) IS NULL
             OR lag(ent_type) OVER (PARTITION BY post_id ORDER BY idx) <> ent_type), false) AS ent_start
  FROM looked),
ann AS (
  SELECT user_id, post_id, idx, token, class,
         CAST(sum(s_start) OVER (PARTITION BY post_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING
                                 AND CURRENT ROW) - 1 AS INTEGER) AS sent_id,
         lemma, pos, ent_type, ent_start
  FROM starts)"""

FEATURE_CTES = f"""
ptot AS (
  SELECT user_id, count(*) AS n, sum(hashtags_count) AS s_hashtags, sum(mentions_count) AS s_mentions,
         sum(fav_count) AS s_favs, sum(rt_count) AS s_rts, count(*) FILTER (WHERE has_media) AS s_media,
         count(*) FILTER (WHERE has_url) AS s_url, count(*) FILTER (WHERE is_reply) AS s_reply,
         sum(coalesce(length(text), 0)) AS s_chars
  FROM tl GROUP BY user_id),
psent AS (
  SELECT user_id, post_id, count(*)::DOUBLE / (max(sent_id) + 1) AS ratio FROM ann GROUP BY user_id, post_id),
ttot AS (
  SELECT user_id, count(*) AS s_tokens,
         sum(CASE WHEN class = 'alpha' THEN length(token) ELSE 0 END) AS s_letters,
         count(DISTINCT CASE WHEN class = 'alpha' THEN lemma END) AS s_vocab,
         count(*) FILTER (WHERE ent_start) AS s_entities,
         count(*) FILTER (WHERE class = 'question') AS s_question,
         count(*) FILTER (WHERE class = 'exclamation') AS s_exclamation,
         count(*) FILTER (WHERE class = 'number') AS s_number,
         count(*) FILTER (WHERE class = 'alpha' AND pos = 'ADJ') AS s_adjective,
         count(*) FILTER (WHERE class = 'emoticon') AS s_emoticon,
         count(*) FILTER (WHERE class = 'special') AS s_special
  FROM ann GROUP BY user_id),
stot AS (SELECT user_id, sum(ratio) AS s_sent FROM psent GROUP BY user_id),
tot AS (
  SELECT p.*, coalesce(t.s_tokens, 0) AS s_tokens, coalesce(t.s_letters, 0) AS s_letters,
         coalesce(t.s_vocab, 0) AS s_vocab, coalesce(t.s_entities, 0) AS s_entities,
         coalesce(t.s_question, 0) AS s_question, coalesce(t.s_exclamation, 0) AS s_exclamation,
         coalesce(t.s_number, 0) AS s_number, coalesce(t.s_adjective, 0) AS s_adjective,
         coalesce(t.s_emoticon, 0) AS s_emoticon, coalesce(t.s_special, 0) AS s_special,
         coalesce(s.s_sent, 0.0) AS s_sent
  FROM ptot p LEFT JOIN ttot t USING (user_id) LEFT JOIN stot s USING (user_id)),
ling AS (
  SELECT user_id,
    {_r5('s_tokens / n')} AS tokens_count, {_r5('s_letters / n')} AS word_length,
    {_r5('round(s_sent / n, 9)')} AS sent_length, {_r5('s_vocab / n')} AS vocab_size,
    {_r5('s_chars / n')} AS tweet_length, {_r5('s_entities / n')} AS named_entities,
    {_r5('s_question / n')} AS question_marks, {_r5('s_exclamation / n')} AS exclamation_marks,
    {_r5('s_number / n')} AS numbers, {_r5('s_adjective / n')} AS adjectives,
    {_r5('s_emoticon / n')} AS emoticons, {_r5('s_special / n')} AS special_characters
  FROM tot),
eng AS (
  SELECT user_id, {_r5('s_hashtags / n')} AS hashtags, {_r5('s_mentions / n')} AS mentions,
         {_r5('s_favs / n')} AS favs, {_r5('s_rts / n')} AS rts, {_r5('s_media / n')} AS media_ll,
         {_r5('s_url / n')} AS url_ll, {_r5('s_reply / n')} AS reply_ll
  FROM ptot),
pfeat AS (
  SELECT user_id, coalesce(description, '') AS description,
         {_r5('CASE WHEN coalesce(followers_count, 0) = 0 THEN coalesce(friends_count, 0)::DOUBLE '
              'ELSE coalesce(friends_count, 0)::DOUBLE / followers_count END')} AS followers_friends_ratio,
         coalesce(verified, false) AS is_verified,
         coalesce(url IS NOT NULL AND url <> '', false) AS has_profile_url,
         coalesce(protected, false) AS protected
  FROM profiles),
feat AS (
  SELECT p.user_id, p.description, {', '.join(FEATURES)}
  FROM pfeat p JOIN eng e USING (user_id) JOIN ling l USING (user_id))"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


def _file(name: str) -> str:
    return f"source_file = {_q(name)}"


_TRAIN_TL = _timeline_ctes(_file(TRAIN))

CORPUS_INGEST_SQL = _with(BASE_CTES) + "\nSELECT source_file, user_id, mbti FROM requested"

LABEL_CONFLICTS_SQL = _with(BASE_CTES) + """
SELECT source_file, user_id, count(*) AS listings,
       coalesce(list_sort(list_distinct(list(mbti) FILTER (WHERE NOT bad_label AND mbti IS NOT NULL))),
                []::VARCHAR[]) AS labels,
       count(DISTINCT mbti) FILTER (WHERE NOT bad_label AND mbti IS NOT NULL) >= 2 AS conflict
FROM parsed WHERE user_id IS NOT NULL
GROUP BY source_file, user_id HAVING count(*) >= 2"""

CORPUS_OVERLAP_SQL = _with(BASE_CTES) + """
SELECT a.user_id, a.source_file AS file_a, b.source_file AS file_b, a.mbti AS label_a, b.mbti AS label_b,
       coalesce(a.mbti = b.mbti, false) AS same_label
FROM requested a JOIN requested b ON a.user_id = b.user_id AND a.source_file < b.source_file"""

PROFILE_UPSERT_SQL = _with(BASE_CTES) + "\nSELECT * FROM profiles"

STATUS_INGEST_SQL = _with(BASE_CTES) + """
SELECT post_id, user_id, created_at, text, hashtags_count, mentions_count, fav_count, rt_count,
       has_media, has_url, is_reply, is_repost FROM posts"""

SNAPSHOT_CUTOFF_SQL = _with(BASE_CTES) + f"""
SELECT post_id, user_id, created_at, is_repost FROM posts WHERE post_id <= {MAX_STATUS_ID}"""

RECORD_DEFAULTS_SQL = """
SELECT 'text' AS field, count(*) FILTER (WHERE text IS NULL) AS missing FROM statuses
UNION ALL SELECT 'favorite_count', count(*) FILTER (WHERE favorite_count IS NULL) FROM statuses
UNION ALL SELECT 'retweet_count', count(*) FILTER (WHERE retweet_count IS NULL) FROM statuses
UNION ALL SELECT 'entities', count(*) FILTER (WHERE entities IS NULL) FROM statuses
UNION ALL SELECT 'lang', count(*) FILTER (WHERE lang IS NULL) FROM statuses"""

POST_SEARCH_SQL = _with(BASE_CTES) + """
SELECT post_id, user_id, CAST(coalesce(length(text), 0) AS INTEGER) AS text_length
FROM posts WHERE coalesce(contains(text, 'ü'), false)"""

PUBLIC_PROFILES_SQL = _with(BASE_CTES, _TRAIN_TL) + "\nSELECT user_id, mbti FROM pub"

LATEST_POSTS_SQL = _with(BASE_CTES, _TRAIN_TL) + \
    "\nSELECT user_id, post_id, CAST(rank AS INTEGER) AS rank, is_repost FROM latest"

ORIGINAL_POSTS_SQL = _with(BASE_CTES, _TRAIN_TL) + "\nSELECT * FROM tl"

VALID_AUTHORS_SQL = _with(BASE_CTES, _TRAIN_TL) + """
SELECT r.user_id, r.mbti, CAST(count(*) AS INTEGER) AS n_posts
FROM req r JOIN tl USING (user_id) GROUP BY r.user_id, r.mbti"""

DROPPED_AUTHORS_SQL = _with(BASE_CTES, _TRAIN_TL) + """
SELECT r.user_id, r.mbti,
       CASE WHEN p.user_id IS NULL THEN 'no_profile' WHEN coalesce(p.protected, false) THEN 'protected'
            ELSE 'no_posts' END AS reason
FROM req r LEFT JOIN profiles p USING (user_id)
WHERE r.user_id NOT IN (SELECT user_id FROM tl)"""

TIMELINE_COVERAGE_SQL = _with(BASE_CTES, _TRAIN_TL) + f""",
prof AS (SELECT r.user_id FROM req r JOIN profiles USING (user_id)),
ranked AS (
  SELECT p.user_id, p.post_id, p.is_repost,
         row_number() OVER (PARTITION BY p.user_id ORDER BY p.post_id DESC) AS rk
  FROM posts p JOIN prof USING (user_id) WHERE p.post_id <= {MAX_STATUS_ID})
SELECT a.user_id,
  (SELECT count(*) FROM posts p WHERE p.user_id = a.user_id) AS fetched,
  (SELECT count(*) FROM posts p WHERE p.user_id = a.user_id AND p.post_id > {MAX_STATUS_ID}) AS after_cutoff,
  (SELECT count(*) FROM ranked k WHERE k.user_id = a.user_id AND k.rk > {TIMELINE_SIZE}) AS capped,
  (SELECT count(*) FROM ranked k WHERE k.user_id = a.user_id AND k.rk <= {TIMELINE_SIZE} AND k.is_repost)
    AS reposts_removed,
  (SELECT count(*) FROM ranked k WHERE k.user_id = a.user_id AND k.rk <= {TIMELINE_SIZE} AND NOT k.is_repost)
    AS kept
FROM prof a"""

_TRAIN_FEATURES = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES, FEATURE_CTES)

TOKENS_SQL = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES) + "\nSELECT user_id, post_id, idx, token FROM tok"
TOKEN_CLASSES_SQL = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES) + "\nSELECT post_id, idx, class FROM cls"
SENTENCES_SQL = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES) + "\nSELECT post_id, idx, sent_id FROM ann"
LEMMAS_SQL = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES) + "\nSELECT post_id, idx, lemma FROM ann"
POS_TAGS_SQL = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES) + "\nSELECT post_id, idx, pos FROM ann"
TOKEN_ANNOTATIONS_SQL = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES) + "\nSELECT * FROM ann"
ENTITY_SPANS_SQL = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES) + """,
spans AS (
  SELECT *, sum(CAST(ent_start AS INTEGER)) OVER (PARTITION BY post_id ORDER BY idx
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span
  FROM ann)
SELECT post_id, CAST(min(idx) AS INTEGER) AS start_idx, min(ent_type) AS ent_type,
       CAST(count(*) AS INTEGER) AS n_tokens
FROM spans WHERE ent_type IS NOT NULL GROUP BY post_id, span"""

ENGAGEMENT_RATES_SQL = _TRAIN_FEATURES + "\nSELECT user_id, hashtags, mentions, favs, rts FROM eng"
POST_TYPE_SHARES_SQL = _TRAIN_FEATURES + "\nSELECT user_id, media_ll, url_ll, reply_ll FROM eng"
LINGUISTIC_FEATURES_SQL = _TRAIN_FEATURES + "\nSELECT * FROM ling"
TEXT_SIZE_SQL = _TRAIN_FEATURES + "\nSELECT user_id, tokens_count, tweet_length FROM ling"
WORD_LENGTH_SQL = _TRAIN_FEATURES + "\nSELECT user_id, word_length FROM ling"
SENTENCE_LENGTH_SQL = _TRAIN_FEATURES + "\nSELECT user_id, sent_length FROM ling"
VOCAB_SIZE_SQL = _TRAIN_FEATURES + "\nSELECT user_id, vocab_size FROM ling"
ENTITY_RATE_SQL = _TRAIN_FEATURES + "\nSELECT user_id, named_entities FROM ling"
ADJECTIVE_RATE_SQL = _TRAIN_FEATURES + "\nSELECT user_id, adjectives FROM ling"
TOKEN_CLASS_RATES_SQL = _TRAIN_FEATURES + """
SELECT user_id, question_marks, exclamation_marks, numbers, emoticons, special_characters FROM ling"""
PROFILE_FEATURES_SQL = _TRAIN_FEATURES + "\nSELECT * FROM pfeat"
AUTHOR_FEATURES_SQL = _TRAIN_FEATURES + "\nSELECT * FROM feat"

LEXICON_COVERAGE_SQL = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES) + """
SELECT a.user_id, count(*) AS alpha_tokens, count(l.word) AS known,
       count(l.word)::DOUBLE / count(*) AS coverage
FROM ann a LEFT JOIN lex l ON l.word = lower(a.token)
WHERE a.class = 'alpha' GROUP BY a.user_id"""

OOV_WORDS_SQL = _with(BASE_CTES, _TRAIN_TL, ANNOTATION_CTES) + """
SELECT lower(token) AS word, count(*) AS occurrences, count(DISTINCT user_id) AS authors
FROM ann WHERE class = 'alpha' AND lower(token) NOT IN (SELECT word FROM lex)
GROUP BY lower(token) ORDER BY occurrences DESC, word ASC LIMIT 100"""


def _model_cte(name: str, model: str) -> str:
    cols = ", ".join(FEATURES)
    return f"""{name} AS (SELECT row_index AS model_order, mbti, {cols} FROM class_models
                   WHERE model_name = {_q(model)})"""


def _distance_expr(a: str, m: str) -> str:
    terms = [f"CASE WHEN {m}.{f} IS NULL THEN 0.0 ELSE abs(CAST({a}.{f} AS DOUBLE) - {m}.{f}) END"
             for f in FEATURES]
    return "0.0 + " + " + ".join(terms)


def _scored(files: str, model: str, labels_from: str = "req") -> str:
    """CTEs through ``dist`` and ``best`` for authors selected by ``files`` under ``model``."""
    return _with(BASE_CTES, _timeline_ctes(files), ANNOTATION_CTES, FEATURE_CTES, _model_cte("m", model)) + f""",
dist AS (
  SELECT f.user_id, m.mbti, m.model_order, {_distance_expr('f', 'm')} AS distance
  FROM feat f, m),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(distance, 9), model_order) AS pos
    FROM dist) WHERE pos <= 2),
pred AS (
  SELECT b.user_id, b.mbti AS prediction, r.mbti AS gold, {_r5('b.distance')} AS error
  FROM best b LEFT JOIN {labels_from} r USING (user_id) WHERE b.pos = 1)"""


FEATURE_VECTORS_SQL = _TRAIN_FEATURES + f"""
SELECT user_id, [{', '.join(f'CAST({f} AS DOUBLE)' for f in FEATURES)}] AS vector FROM feat"""

LABELLED_FEATURES_SQL = _TRAIN_FEATURES + f"""
SELECT r.user_id, r.mbti, f.description, {', '.join('f.' + f for f in FEATURES)}
FROM req r JOIN feat f USING (user_id) WHERE r.mbti IS NOT NULL"""

_UNITS = ", ".join(
    f"round_even(sum(round_even(CAST({f} AS DOUBLE) * 100000.0, 0))::DOUBLE / count(*), 0) / 100000.0 AS {f}"
    for f in FEATURES)

TRAIN_MODEL_SQL = _TRAIN_FEATURES + f""",
lab AS (SELECT r.mbti, f.* EXCLUDE (user_id) FROM req r JOIN feat f USING (user_id) WHERE r.mbti IS NOT NULL),
cent AS (SELECT mbti, count(*) AS n_authors, {_UNITS} FROM lab GROUP BY mbti)
SELECT CAST(row_number() OVER (ORDER BY mbti) - 1 AS INTEGER) AS row_index, mbti, {', '.join(FEATURES)}
FROM cent"""

CLASS_CENTROIDS_SQL = TRAIN_MODEL_SQL.rsplit("SELECT CAST(row_number()", 1)[0] + f"""
SELECT mbti, feature, mean, n_authors FROM cent
UNPIVOT (mean FOR feature IN ({', '.join(FEATURES)}))"""

CLASS_DISTANCES_SQL = _scored(_file(TRAIN), MODEL) + "\nSELECT user_id, mbti, model_order, distance FROM dist"
NEAREST_CLASS_SQL = _scored(_file(TRAIN), MODEL) + "\nSELECT user_id, prediction, error FROM pred"
PREDICTION_MARGIN_SQL = _scored(_file(TRAIN), MODEL) + """
SELECT a.user_id, a.mbti AS first, b.mbti AS second,
       CASE WHEN b.user_id IS NULL THEN NULL WHEN round(a.distance, 9) = round(b.distance, 9) THEN 0.0
            ELSE b.distance - a.distance END AS margin
FROM best a LEFT JOIN best b ON a.user_id = b.user_id AND b.pos = 2 WHERE a.pos = 1"""
PREDICT_AUTHORS_SQL = _scored(_file(BATCH), MODEL) + "\nSELECT * FROM pred"
PREDICTION_EXPORT_SQL = _scored(_file(GOLD), MODEL) + """
SELECT b.user_id, b.mbti AS prediction, r.mbti AS gold, b.distance AS error
FROM best b LEFT JOIN req r USING (user_id) WHERE b.pos = 1"""

_GOLD_SCORED = _scored(f"{_file(GOLD)} AND mbti IS NOT NULL", MODEL)

EVALUATE_MODEL_SQL = _GOLD_SCORED + """
SELECT count(*) AS n_requested, count(p.prediction) AS n_scored,
       (count(*) FILTER (WHERE p.prediction = r.mbti))::DOUBLE / count(p.prediction) AS accuracy,
       sum(round_even(p.error * 100000.0, 0)) / count(p.prediction) / 100000.0 AS mean_error
FROM req r LEFT JOIN pred p USING (user_id)"""

CONFUSION_MATRIX_SQL = _GOLD_SCORED + """
SELECT gold, prediction, count(*) AS authors FROM pred WHERE gold IS NOT NULL GROUP BY gold, prediction"""

PER_CLASS_METRICS_SQL = CONFUSION_MATRIX_SQL.rsplit("SELECT gold, prediction", 1)[0] + """,
cm AS (SELECT gold, prediction, count(*) AS authors FROM pred WHERE gold IS NOT NULL GROUP BY gold, prediction),
labels AS (SELECT gold AS label FROM cm UNION SELECT prediction FROM cm),
t AS (
  SELECT l.label,
         coalesce((SELECT sum(authors) FROM cm WHERE gold = l.label), 0) AS support,
         coalesce((SELECT sum(authors) FROM cm WHERE prediction = l.label), 0) AS predicted,
         coalesce((SELECT sum(authors) FROM cm WHERE gold = l.label AND prediction = l.label), 0) AS correct
  FROM labels l),
pr AS (
  SELECT *, CASE WHEN predicted = 0 THEN NULL ELSE correct::DOUBLE / predicted END AS precision,
            CASE WHEN support = 0 THEN NULL ELSE correct::DOUBLE / support END AS recall
  FROM t)
SELECT label, CAST(support AS BIGINT) AS support, CAST(predicted AS BIGINT) AS predicted,
       CAST(correct AS BIGINT) AS correct, precision, recall,
       CASE WHEN precision + recall = 0 THEN NULL ELSE 2.0 * precision * recall / (precision + recall) END AS f1
FROM pr"""

DIMENSION_ACCURACY_SQL = _GOLD_SCORED + """,
positions AS (SELECT unnest([1, 2, 3, 4]) AS position)
SELECT CAST(position AS INTEGER) AS position,
       count(*) FILTER (WHERE substr(p.prediction, position, 1) = substr(p.gold, position, 1)) AS agree,
       (count(*) FILTER (WHERE substr(p.prediction, position, 1) = substr(p.gold, position, 1)))::DOUBLE
         / count(*) AS accuracy
FROM positions, pred p WHERE p.gold IS NOT NULL GROUP BY position"""

MODEL_LOAD_SQL = f"""
SELECT row_index AS model_order, mbti, {', '.join(FEATURES)} FROM class_models
WHERE model_name = {_q(MODEL)}"""

MODEL_DIFF_SQL = f"""
WITH a AS (SELECT mbti, feature, value_a FROM (SELECT mbti, {', '.join(FEATURES)} FROM class_models
           WHERE model_name = {_q(MODEL)}) UNPIVOT INCLUDE NULLS (value_a FOR feature IN ({', '.join(FEATURES)}))),
b AS (SELECT mbti, feature, value_b FROM (SELECT mbti, {', '.join(FEATURES)} FROM class_models
      WHERE model_name = {_q(OTHER_MODEL)}) UNPIVOT INCLUDE NULLS (value_b FOR feature IN ({', '.join(FEATURES)})))
SELECT mbti, feature, value_a, value_b, value_b - value_a AS delta FROM a JOIN b USING (mbti, feature)"""

FEATURE_CLASS_SUMMARY_SQL = _TRAIN_FEATURES + f""",
lab AS (SELECT r.mbti, {', '.join(f'CAST(f.{c} AS DOUBLE) AS {c}' for c in FEATURES)}
        FROM req r JOIN feat f USING (user_id) WHERE r.mbti IS NOT NULL),
lng AS (SELECT mbti, feature, value FROM lab UNPIVOT (value FOR feature IN ({', '.join(FEATURES)})))
SELECT mbti, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM lng GROUP BY mbti, feature"""

CLASS_DISTRIBUTION_SQL = _with(BASE_CTES, _timeline_ctes("true")) + """,
valid AS (SELECT DISTINCT user_id FROM tl)
SELECT r.source_file, r.mbti, count(*) AS requested, count(v.user_id) AS valid
FROM requested r LEFT JOIN valid v USING (user_id) GROUP BY r.source_file, r.mbti"""

FETCH_OUTCOMES_SQL = """
SELECT user_id, endpoint, count(*) AS attempts, count(*) FILTER (WHERE http_status = 429) AS rate_limited,
       min(requested_at) AS first_at, max(requested_at) AS last_at,
       arg_max_null(http_status, (requested_at, attempt_id)) AS last_status,
       arg_max_null(returned_count, (requested_at, attempt_id)) AS last_returned
FROM fetch_attempts GROUP BY user_id, endpoint"""

RATE_LIMIT_WINDOWS_SQL = """
SELECT endpoint, time_bucket(INTERVAL 15 MINUTE, requested_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       count(*) AS attempts, count(*) FILTER (WHERE http_status = 429) AS refused,
       (count(*) FILTER (WHERE http_status = 429))::DOUBLE / count(*) AS share_refused
FROM fetch_attempts GROUP BY ALL"""

DUPLICATE_STATUSES_SQL = """
SELECT id AS post_id, count(*) AS copies, count(DISTINCT fetched_at) AS versions,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       arg_max_null(favorite_count, fetched_at) - arg_min_null(favorite_count, fetched_at) AS fav_growth
FROM statuses GROUP BY id HAVING count(*) >= 2"""

LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch(fetched_at) - epoch(created_at) > 2592000) AS late_rows,
       CAST(floor(max(epoch(fetched_at) - epoch(created_at))) AS BIGINT) AS max_delay_s
FROM statuses GROUP BY ALL"""

CRAWL_RESUME_SQL = _with(BASE_CTES) + """,
users AS (SELECT DISTINCT user_id FROM requested),
last AS (
  SELECT user_id, endpoint, arg_max_null(http_status, (requested_at, attempt_id)) AS status
  FROM fetch_attempts WHERE user_id IN (SELECT user_id FROM users) GROUP BY user_id, endpoint),
shown AS (
  SELECT u.user_id, 'users/show' AS endpoint,
         CASE WHEN l.status IS NULL THEN 'never_attempted'
              WHEN l.status = 429 OR l.status >= 500 THEN 'retry' END AS reason
  FROM users u LEFT JOIN last l ON l.user_id = u.user_id AND l.endpoint = 'users/show'),
ready AS (
  SELECT l.user_id FROM last l JOIN profiles p USING (user_id)
  WHERE l.endpoint = 'users/show' AND l.status = 200 AND NOT coalesce(p.protected, false)),
timeline AS (
  SELECT r.user_id, 'statuses/user_timeline' AS endpoint,
         CASE WHEN l.status IS NULL THEN 'never_attempted'
              WHEN l.status = 429 OR l.status >= 500 THEN 'retry' END AS reason
  FROM ready r LEFT JOIN last l ON l.user_id = r.user_id AND l.endpoint = 'statuses/user_timeline')
SELECT * FROM shown WHERE reason IS NOT NULL
UNION ALL SELECT * FROM timeline WHERE reason IS NOT NULL"""

STREAM_AUTHOR_COUNTS_SQL = _with(BASE_CTES) + f"""
SELECT user_id, count(*) AS statuses, count(*) FILTER (WHERE is_repost) AS reposts,
       count(*) FILTER (WHERE post_id <= {MAX_STATUS_ID}) AS before_cutoff,
       (SELECT max(s.fetched_at) FROM statuses s WHERE s."user".id = p.user_id) AS last_fetched
FROM posts p GROUP BY user_id"""

STREAM_LATEST_POSTS_SQL = _with(BASE_CTES) + f"""
SELECT user_id, post_id, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, post_id, row_number() OVER (PARTITION BY user_id ORDER BY post_id DESC) AS rank
  FROM posts WHERE post_id <= {MAX_STATUS_ID}) WHERE rank <= {TIMELINE_SIZE}"""

STATUS_MERGE_SQL = _with(BASE_CTES) + "\nSELECT * FROM posts"

AUTHOR_ACTIVITY_SQL = _with(BASE_CTES, _TRAIN_TL) + f""",
acts AS (
  SELECT l.user_id, epoch_us(l.created_at) AS us FROM latest l WHERE NOT l.is_repost),
agg AS (
  SELECT user_id, count(*) AS n_posts, count(DISTINCT floor(us / 86400000000)) AS active_days,
         count(*) FILTER (WHERE floor((us % 86400000000) / 3600000000) < 6) AS night,
         count(*) FILTER (WHERE (floor(us / 86400000000) + 3) % 7 >= 5) AS weekend
  FROM acts GROUP BY user_id)
SELECT user_id, n_posts, active_days,
       CASE WHEN active_days > 0 THEN {_r5('n_posts / active_days')} END AS posts_per_active_day,
       {_r5('night / n_posts')} AS night_share, {_r5('weekend / n_posts')} AS weekend_share
FROM agg"""


def _file_stats(tag: str, name: str) -> str:
    cols = ", ".join(f"CAST(f.{c} AS DOUBLE) AS {c}" for c in FEATURES)
    return f"""
rows_{tag} AS (SELECT {cols} FROM feat f WHERE f.user_id IN
               (SELECT user_id FROM requested WHERE source_file = {_q(name)})),
long_{tag} AS (SELECT feature, value FROM rows_{tag} UNPIVOT (value FOR feature IN ({', '.join(FEATURES)}))),
stats_{tag} AS (SELECT feature, count(value) AS n_{tag}, avg(value) AS mean_{tag}, stddev_samp(value) AS sd_{tag}
                FROM long_{tag} GROUP BY feature)"""


FEATURE_SHIFT_SQL = _with(BASE_CTES, _timeline_ctes(f"source_file IN ({_q(TRAIN)}, {_q(GOLD)})"),
                          ANNOTATION_CTES, FEATURE_CTES) + "," + _file_stats("a", TRAIN) + "," + \
    _file_stats("b", GOLD) + """
SELECT coalesce(a.feature, b.feature) AS feature, coalesce(n_a, 0) AS n_a, mean_a, sd_a,
       coalesce(n_b, 0) AS n_b, mean_b, sd_b,
       CASE WHEN sqrt((sd_a * sd_a + sd_b * sd_b) / 2.0) = 0 THEN NULL
            ELSE (mean_b - mean_a) / sqrt((sd_a * sd_a + sd_b * sd_b) / 2.0) END AS smd
FROM stats_a a FULL JOIN stats_b b USING (feature)"""


def _nearest_ctes(features: str, model: str, model_key: str | None = None) -> str:
    """CTEs dist_all and best_all: every author of ``features`` against every row of ``model``.

    With ``model_key`` the model has several models (one per key value) and
    each author is scored under each.
    """
    key_sel = f"m.{model_key} AS mkey, " if model_key else "NULL AS mkey, "
    return f"""
dist_all AS (
  SELECT {key_sel}f.user_id, m.mbti, m.model_order, {_distance_expr('f', 'm')} AS distance
  FROM {features} f, {model} m),
best_all AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY mkey, user_id ORDER BY round(distance, 9), model_order) AS pos
    FROM dist_all) WHERE pos = 1)"""


_BOTH = f"source_file IN ({_q(TRAIN)}, {_q(GOLD)})"

TRAIN_EVALUATE_SQL = _with(BASE_CTES, _timeline_ctes(_BOTH), ANNOTATION_CTES, FEATURE_CTES) + f""",
train_lab AS (
  SELECT r.mbti, f.* EXCLUDE (user_id, description) FROM requested r JOIN feat f USING (user_id)
  WHERE r.source_file = {_q(TRAIN)} AND r.mbti IS NOT NULL),
cent AS (SELECT mbti, {_UNITS} FROM train_lab GROUP BY mbti),
tm AS (SELECT CAST(row_number() OVER (ORDER BY mbti) - 1 AS INTEGER) AS model_order, * FROM cent),
gold AS (SELECT user_id, mbti FROM requested WHERE source_file = {_q(GOLD)} AND mbti IS NOT NULL),
gold_feat AS (SELECT f.* FROM feat f WHERE f.user_id IN (SELECT user_id FROM gold)),""" + \
    _nearest_ctes("gold_feat", "tm").lstrip() + f"""
SELECT CAST((SELECT count(*) FROM tm) AS INTEGER) AS n_classes, count(*) AS n_requested,
       count(b.mbti) AS n_scored,
       (count(*) FILTER (WHERE b.mbti = g.mbti))::DOUBLE / count(b.mbti) AS accuracy,
       sum(round_even(b.distance * 100000.0, 0)) / count(b.mbti) / 100000.0 AS mean_error
FROM gold g LEFT JOIN best_all b USING (user_id)"""

MODEL_COMPARISON_SQL = _with(BASE_CTES, _timeline_ctes(f"{_file(GOLD)} AND mbti IS NOT NULL"), ANNOTATION_CTES,
                             FEATURE_CTES) + f""",
cm AS (SELECT model_name, row_index AS model_order, mbti, {', '.join(FEATURES)} FROM class_models),
gold_feat AS (SELECT f.* FROM feat f WHERE f.user_id IN (SELECT user_id FROM req)),""" + \
    _nearest_ctes("gold_feat", "cm", "model_name").lstrip() + f""",
names AS (SELECT DISTINCT model_name FROM class_models),
scored AS (
  SELECT n.model_name, count(b.mbti) AS n_scored,
         (count(*) FILTER (WHERE b.mbti = r.mbti))::DOUBLE / count(b.mbti) AS accuracy,
         sum(round_even(b.distance * 100000.0, 0)) / count(b.mbti) / 100000.0 AS mean_error
  FROM names n CROSS JOIN req r LEFT JOIN best_all b ON b.mkey = n.model_name AND b.user_id = r.user_id
  GROUP BY n.model_name)
SELECT model_name, n_scored, accuracy, mean_error,
       CAST(row_number() OVER (ORDER BY accuracy DESC NULLS LAST, mean_error ASC NULLS LAST, model_name) AS INTEGER)
         AS rank
FROM scored"""
