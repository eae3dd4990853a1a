"""DuckDB SQL restating what the jobs return, over views named after the tables.

Each constant computes one job's result independently of Spark (RE2 regular
expressions, DuckDB's own date parsing and windows), so the tests can compare a
job's rows with it. The views are raw_posts, scoring_requests and stop_words.
"""

# The text cleaner: lower-case, drop links, drop mentions, keep a-z and digits, squeeze.
CLEAN_TEXT_EXPR = r"""trim(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(text, '')),
    '(?:http|www\.)[^ \t\n\x0B\f\r]+', ' ', 'g'), '@[A-Za-z0-9_]+', ' ', 'g'), '[^a-z0-9]+', ' ', 'g'))"""

# The date with its zone word deleted and whitespace runs collapsed.
DATE_NO_ZONE_EXPR = r"""regexp_replace(regexp_replace(date, '(:\d\d) [A-Za-z]* (\d)', '\1 \2', 'g'),
    '[ \t\n\x0B\f\r]+', ' ', 'g')"""


def _posted_at(date_no_zone: str) -> str:
    piece = f"substr({date_no_zone}, 5, 24)"
    return (
        f"CASE WHEN regexp_full_match({piece}, '[A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [0-9]{{4}}') "
        f"THEN try_strptime({piece}, '%b %d %H:%M:%S %Y') END"
    )


POSTED_AT_EXPR = _posted_at(DATE_NO_ZONE_EXPR)

# Raw posts with every derived column of the cleaners.
POSTS_CTE = f"""cleaned AS (
  SELECT *, {CLEAN_TEXT_EXPR} AS clean_text,
         CAST(length(text) - length(replace(text, '!', '')) AS INTEGER) AS num_exclaim,
         {POSTED_AT_EXPR} AS posted_at,
         CASE WHEN target IS NOT DISTINCT FROM 0 THEN 0 ELSE 1 END AS label
  FROM raw_posts),
posts AS (
  SELECT *, CAST(length(clean_text) AS INTEGER) AS char_count,
         CAST(length(clean_text) - length(replace(clean_text, ' ', '')) + 1 AS INTEGER) AS total_words,
         CAST(hour(posted_at) AS INTEGER) AS hour,
         CAST(dayofweek(posted_at) + 1 AS INTEGER) AS dayofweek
  FROM cleaned)"""

CLEAN_POST_TEXT_SQL = f"WITH {POSTS_CTE} SELECT id, clean_text, num_exclaim, char_count, total_words FROM posts"

EXCLAIM_COUNT_SQL = f"WITH {POSTS_CTE} SELECT id, num_exclaim FROM posts"

LOWERCASE_TEXT_SQL = "SELECT id, lower(coalesce(text, '')) AS lower_text FROM raw_posts"

_NO_URLS = r"regexp_replace(lower(coalesce(text, '')), '(?:http|www\.)[^ \t\n\x0B\f\r]+', ' ', 'g')"
_NO_MENTIONS = f"regexp_replace({_NO_URLS}, '@[A-Za-z0-9_]+', ' ', 'g')"
_LETTERS_ONLY = rf"regexp_replace({_NO_MENTIONS}, '[^a-z0-9 \t\n\x0B\f\r]', ' ', 'g')"

STRIP_URLS_SQL = f"SELECT id, {_NO_URLS} AS no_urls FROM raw_posts"

STRIP_MENTIONS_SQL = f"SELECT id, {_NO_MENTIONS} AS no_mentions FROM raw_posts"

STRIP_SYMBOLS_SQL = f"SELECT id, {_LETTERS_ONLY} AS letters_only FROM raw_posts"

SQUEEZE_WHITESPACE_SQL = (
    rf"SELECT id, trim(regexp_replace({_LETTERS_ONLY}, '[ \t\n\x0B\f\r]+', ' ', 'g')) AS clean_text FROM raw_posts"
)

CHAR_COUNT_SQL = f"WITH {POSTS_CTE} SELECT id, char_count FROM posts"

WORD_COUNT_SQL = f"WITH {POSTS_CTE} SELECT id, total_words FROM posts"

STRIP_TIMEZONE_SQL = f"SELECT id, {DATE_NO_ZONE_EXPR} AS date_no_zone FROM raw_posts"

PARSE_POST_DATE_SQL = f"WITH {POSTS_CTE} SELECT id, posted_at FROM posts"

DATE_FEATURES_SQL = f"WITH {POSTS_CTE} SELECT id, hour, dayofweek FROM posts"

BINARIZE_LABEL_SQL = f"WITH {POSTS_CTE} SELECT id, target, label FROM posts"

PREPARE_POSTS_SQL = (
    f"WITH {POSTS_CTE} SELECT id, hour, dayofweek, char_count, total_words, num_exclaim, clean_text, label FROM posts"
)

DEFAULT_TIMESTAMP_SQL = f"""WITH t AS (
  SELECT request_id, received_at,
         CASE WHEN date IS NULL THEN date_trunc('second', received_at AT TIME ZONE 'UTC')
              ELSE {POSTED_AT_EXPR} END AS post_time
  FROM scoring_requests)
SELECT request_id, received_at AT TIME ZONE 'UTC' AS received_at, post_time, CAST(hour(post_time) AS INTEGER) AS hour,
       CAST(dayofweek(post_time) + 1 AS INTEGER) AS dayofweek
FROM t"""

LABEL_COUNTS_SQL = f"""WITH {POSTS_CTE}, c AS (SELECT label, count(*) AS posts FROM posts GROUP BY label)
SELECT label, posts, sum(posts) OVER () AS total_posts, CAST(count(*) OVER () AS INTEGER) AS classes FROM c"""

CLASS_WEIGHTS_SQL = f"""WITH {POSTS_CTE}, c AS (SELECT label, count(*) AS n FROM posts GROUP BY label),
w AS (SELECT label, sum(n) OVER () / n * count(*) OVER () AS class_weight FROM c)
SELECT p.id, p.label, coalesce(w.class_weight, 1.0) AS class_weight FROM posts p LEFT JOIN w ON p.label = w.label"""

HOURLY_SENTIMENT_PROFILE_SQL = f"""WITH {POSTS_CTE}
SELECT hour, count(*) AS posts, avg(label) AS positive_share, avg(char_count) AS avg_char_count
FROM posts GROUP BY hour"""

HOUR_DISTRIBUTION_SQL = f"WITH {POSTS_CTE} SELECT hour, count(*) AS posts FROM posts GROUP BY hour"

WEEKDAY_DISTRIBUTION_SQL = f"WITH {POSTS_CTE} SELECT dayofweek, count(*) AS posts FROM posts GROUP BY dayofweek"


def _histogram(column: str, bins: int = 20) -> str:
    return f"""WITH {POSTS_CTE},
v AS (SELECT CAST({column} AS DOUBLE) AS x FROM posts WHERE {column} IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CAST(CASE WHEN s.hi > s.lo THEN least(floor((v.x - s.lo) * {bins} / (s.hi - s.lo)) + 1, {bins}) ELSE 1 END AS INTEGER) AS bin
      FROM v, s),
c AS (SELECT bin, count(*) AS posts FROM b GROUP BY bin),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, {bins} + 1) r(i), s
      WHERE s.lo IS NOT NULL AND (s.hi > s.lo OR i = 1))
SELECT g.bin, s.lo + (g.bin - 1) * (s.hi - s.lo) / {bins} AS lower, s.lo + g.bin * (s.hi - s.lo) / {bins} AS upper,
       coalesce(c.posts, 0) AS posts
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin"""


CHAR_COUNT_HISTOGRAM_SQL = _histogram("char_count")

WORD_COUNT_HISTOGRAM_SQL = _histogram("total_words")

EXCLAIM_BY_LABEL_SQL = f"WITH {POSTS_CTE} SELECT num_exclaim, label, count(*) AS posts FROM posts GROUP BY num_exclaim, label"

WEEKDAY_HOUR_ACTIVITY_SQL = f"""WITH {POSTS_CTE}
SELECT dayofweek, hour, count(*) AS posts, avg(label) AS positive_share FROM posts GROUP BY dayofweek, hour"""

EXCLAIM_RATE_BY_HOUR_SQL = f"""WITH {POSTS_CTE}
SELECT hour, count(*) AS posts, avg(num_exclaim) AS avg_exclaim,
       avg(CASE WHEN num_exclaim IS NULL THEN NULL WHEN num_exclaim > 0 THEN 1.0 ELSE 0.0 END) AS share_with_exclaim
FROM posts GROUP BY hour"""

AUTHOR_SENTIMENT_SUMMARY_SQL = f"""WITH {POSTS_CTE}
SELECT author, count(*) AS posts, count(DISTINCT id) AS distinct_ids, avg(label) AS positive_share,
       avg(char_count) AS avg_char_count, min(posted_at) AS first_post_at, max(posted_at) AS last_post_at
FROM posts GROUP BY author"""

TOP_AUTHORS_SQL = f"""WITH {POSTS_CTE},
a AS (SELECT author, count(*) AS posts, avg(label) AS positive_share FROM posts WHERE author IS NOT NULL GROUP BY author),
r AS (SELECT CAST(row_number() OVER (ORDER BY posts DESC, author ASC) AS INTEGER) AS rank, author, posts, positive_share FROM a)
SELECT * FROM r WHERE rank <= 10"""

MENTION_URL_USAGE_BY_LABEL_SQL = rf"""WITH {POSTS_CTE}
SELECT label, count(*) AS posts,
       count(*) FILTER (WHERE regexp_matches(lower(text), '@[A-Za-z0-9_]')) AS with_mention,
       count(*) FILTER (WHERE regexp_matches(lower(text), '(?:http|www\.)[^ \t\n\x0B\f\r]')) AS with_url,
       count(*) FILTER (WHERE contains(text, '!')) AS with_exclaim
FROM posts GROUP BY label"""

DAILY_SENTIMENT_TREND_SQL = f"""WITH {POSTS_CTE}
SELECT CAST(posted_at AS DATE) AS day, count(*) AS posts, avg(label) AS positive_share,
       count(DISTINCT author) AS authors
FROM posts GROUP BY CAST(posted_at AS DATE)"""

RAW_POST_QUALITY_REPORT_SQL = f"""WITH {POSTS_CTE},
v AS (SELECT target, id, date, flag, author, text, count(*) AS copies FROM raw_posts
      GROUP BY target, id, date, flag, author, text),
r AS (SELECT
  count(*) FILTER (WHERE target IS NULL) AS null_target,
  count(*) FILTER (WHERE target IS NOT NULL AND target NOT IN (0, 4)) AS odd_target,
  count(*) FILTER (WHERE date IS NULL OR date = '') AS missing_date,
  count(*) FILTER (WHERE date IS NOT NULL AND date <> '' AND posted_at IS NULL) AS bad_date,
  count(*) FILTER (WHERE text IS NULL) AS null_text,
  count(*) FILTER (WHERE text IS NOT NULL AND clean_text = '') AS empty_clean_text,
  count(*) FILTER (WHERE length(text) > 1000) AS long_text
  FROM posts)
SELECT 'null_target' AS "check", null_target AS "rows" FROM r
UNION ALL SELECT 'odd_target', odd_target FROM r
UNION ALL SELECT 'missing_date', missing_date FROM r
UNION ALL SELECT 'bad_date', bad_date FROM r
UNION ALL SELECT 'null_text', null_text FROM r
UNION ALL SELECT 'empty_clean_text', empty_clean_text FROM r
UNION ALL SELECT 'long_text', long_text FROM r
UNION ALL SELECT 'repeated_row', CAST(coalesce(sum(copies - 1), 0) AS BIGINT) FROM v
UNION ALL SELECT 'reused_id', count(*) FROM (SELECT id FROM v GROUP BY id HAVING count(*) > 1)"""

QUARANTINE_INVALID_POSTS_SQL = f"""WITH {POSTS_CTE}
SELECT target, id, date, flag, author, text,
       CASE WHEN target IS NULL THEN 'null_target' WHEN posted_at IS NULL THEN 'bad_date'
            WHEN text IS NULL THEN 'null_text' END AS reason
FROM posts"""

DUPLICATE_POST_IDS_SQL = """WITH v AS (
  SELECT target, id, date, flag, author, text, count(*) AS copies FROM raw_posts
  GROUP BY target, id, date, flag, author, text)
SELECT id, sum(copies) AS "rows", count(*) AS versions,
       count(DISTINCT target) + max(CASE WHEN target IS NULL THEN 1 ELSE 0 END) AS targets
FROM v GROUP BY id HAVING sum(copies) > 1"""

DEDUP_SCORING_REQUESTS_SQL = """SELECT request_id, any_value(received_at) AT TIME ZONE 'UTC' AS received_at, any_value(channel) AS channel,
       any_value(text) AS text, any_value(date) AS date, count(*) AS deliveries
FROM scoring_requests GROUP BY request_id"""

REQUEST_LATENESS_PROFILE_SQL = f"""WITH d AS (
  SELECT request_id, any_value(received_at) AS received_at, any_value(channel) AS channel, any_value(date) AS date
  FROM scoring_requests GROUP BY request_id),
t AS (SELECT channel, (epoch_us(received_at) - epoch_us({POSTED_AT_EXPR})) / 1e6 AS lag,
             {POSTED_AT_EXPR} AS post_time FROM d)
SELECT channel, count(*) AS requests, count(post_time) AS dated, avg(lag) AS avg_lag_seconds,
       min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds
FROM t GROUP BY channel"""

# Tokens of the cleaned text, and terms: tokens that are not stop words.
TERMS_CTE = f"""{POSTS_CTE},
sw AS (SELECT list(lower(word)) AS words FROM stop_words),
tok AS (SELECT *, list_filter(string_split_regex(lower(clean_text), '[^A-Za-z0-9_]+'), lambda x: length(x) >= 2) AS tokens
        FROM posts),
termed AS (SELECT tok.*, list_filter(tokens, lambda x: NOT list_contains(sw.words, lower(x))) AS terms
           FROM tok CROSS JOIN sw),
numbered AS (SELECT row_number() OVER () AS rn, * FROM termed)"""

TOKENIZE_POSTS_SQL = f"WITH {TERMS_CTE} SELECT id, tokens FROM termed"

REMOVE_STOP_WORDS_SQL = f"WITH {TERMS_CTE} SELECT id, terms FROM termed"

TOKEN_DOCUMENT_FREQUENCY_SQL = f"""WITH {TERMS_CTE},
u AS (SELECT rn, unnest(terms) AS term FROM numbered)
SELECT term, count(DISTINCT rn) AS docs, count(*) AS occurrences FROM u GROUP BY term"""

TOP_TERMS_PER_CLASS_SQL = f"""WITH {TERMS_CTE},
u AS (SELECT rn, label, unnest(terms) AS term FROM numbered),
s AS (SELECT label, term, count(*) AS occurrences, count(DISTINCT rn) AS docs FROM u GROUP BY label, term),
r AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY occurrences DESC, term ASC) AS INTEGER) AS rank,
             term, occurrences, docs FROM s)
SELECT * FROM r WHERE rank <= 20"""

NUMERIC_FEATURE_VECTORS_SQL = f"""WITH {POSTS_CTE}
SELECT id, [coalesce(CAST(hour AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(dayofweek AS DOUBLE), 'NaN'::DOUBLE),
            coalesce(CAST(char_count AS DOUBLE), 'NaN'::DOUBLE), coalesce(CAST(total_words AS DOUBLE), 'NaN'::DOUBLE),
            coalesce(CAST(num_exclaim AS DOUBLE), 'NaN'::DOUBLE)] AS numeric
FROM posts"""

_FEATURES = ["hour", "dayofweek", "char_count", "total_words", "num_exclaim"]

NUMERIC_FEATURE_SCALES_SQL = f"""WITH {POSTS_CTE},
k AS (SELECT * FROM posts WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _FEATURES)}),
s AS (SELECT count(*) AS n, {', '.join(f'stddev_samp({c}) AS s{i}' for i, c in enumerate(_FEATURES))} FROM k)
""" + "\nUNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS feature, n AS \"rows\", s{i} AS std, "
    f"CASE WHEN s{i} IS NULL THEN NULL WHEN s{i} = 0 THEN 0.0 ELSE 1.0 / s{i} END AS factor FROM s"
    for i, c in enumerate(_FEATURES)
)

# 32-bit x86 MurmurHash3 of an ASCII term with seed 42, taken modulo 65,536: the model's hash bucket.
# Multipliers and constants of the algorithm: c1 = 0xcc9e2d51, c2 = 0x1b873593, n = 0xe6546b64,
# finalisation 0x85ebca6b and 0xc2b2ae35; rotations by 15 and 13; seed 42.
TERM_BUCKET_CTE = """word_blocks AS (
  SELECT term, length(term) AS n,
         list_transform(range(0, (length(term) + 3) // 4), lambda i:
           CAST(ascii(substr(term, 4 * i + 1, 1)) + 256 * ascii(substr(term, 4 * i + 2, 1))
                + 65536 * ascii(substr(term, 4 * i + 3, 1)) + 16777216 * ascii(substr(term, 4 * i + 4, 1)) AS UBIGINT)) AS w
  FROM vocabulary),
mixed_blocks AS (
  SELECT term, n, list_transform(w, lambda x:
           ((((x * 3432918353) % 4294967296) * 32768) % 4294967296 + ((x * 3432918353) % 4294967296) // 131072)
           * 461845907 % 4294967296) AS k
  FROM word_blocks),
body_hash AS (
  SELECT term, n, k,
         list_reduce(list_prepend(CAST(42 AS UBIGINT), k[1 : n // 4]), lambda h, x:
           ((((xor(h, x) * 8192) % 4294967296 + xor(h, x) // 524288) * 5 + 3864292196) % 4294967296)) AS h
  FROM mixed_blocks),
tail_hash AS (
  SELECT term, xor(CASE WHEN n % 4 > 0 THEN xor(h, k[-1]) ELSE h END, CAST(n AS UBIGINT)) AS h FROM body_hash),
fmix1 AS (SELECT term, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM tail_hash),
fmix2 AS (SELECT term, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM fmix1),
term_bucket AS (SELECT term, CAST(xor(h, h >> 16) % 65536 AS INTEGER) AS bucket FROM fmix2)"""

_VOCABULARY = "vocabulary AS (SELECT DISTINCT term FROM (SELECT unnest(terms) AS term FROM termed))"

HASHED_TERM_COUNTS_SQL = f"""WITH {TERMS_CTE}, {_VOCABULARY}, {TERM_BUCKET_CTE},
u AS (SELECT rn, id, unnest(terms) AS term FROM numbered)
SELECT u.id, b.bucket, CAST(count(*) AS DOUBLE) AS tf
FROM u JOIN term_bucket b ON u.term = b.term GROUP BY u.rn, u.id, b.bucket"""

TFIDF_WEIGHTS_SQL = f"""WITH {TERMS_CTE}, {_VOCABULARY}, {TERM_BUCKET_CTE},
u AS (SELECT DISTINCT rn, b.bucket FROM (SELECT rn, unnest(terms) AS term FROM numbered) x JOIN term_bucket b ON x.term = b.term),
d AS (SELECT bucket, count(*) AS doc_freq FROM u GROUP BY bucket),
n AS (SELECT CAST(count(*) AS DOUBLE) AS rows FROM posts)
SELECT bucket, doc_freq, CASE WHEN doc_freq >= 5 THEN ln((n.rows + 1) / (doc_freq + 1)) ELSE 0.0 END AS idf FROM d, n"""

HASH_BUCKET_COLLISIONS_SQL = f"""WITH {TERMS_CTE}, {_VOCABULARY}, {TERM_BUCKET_CTE}
SELECT bucket, CAST(count(*) AS INTEGER) AS term_count, list_sort(list(term)) AS terms
FROM term_bucket GROUP BY bucket HAVING count(*) >= 2"""

NEGATION_LOSS_BY_LABEL_SQL = f"""WITH {TERMS_CTE},
lost AS (SELECT list_filter(['no', 'nor', 'not'], lambda x: list_contains(sw.words, x)) AS words FROM sw),
h AS (SELECT label, length(list_filter(tokens, lambda t: list_contains(lost.words, lower(t)))) AS hits FROM termed, lost)
SELECT label, count(*) AS posts, count(*) FILTER (WHERE hits > 0) AS with_negation,
       CAST(coalesce(sum(hits), 0) AS BIGINT) AS negation_tokens
FROM h GROUP BY label"""

CONFLICTING_TEXT_LABELS_SQL = f"""WITH {POSTS_CTE}
SELECT clean_text, count(DISTINCT id) FILTER (label = 0) AS negative_posts,
       count(DISTINCT id) FILTER (label = 1) AS positive_posts, count(DISTINCT author) AS authors
FROM posts WHERE target IS NOT NULL AND clean_text <> ''
GROUP BY clean_text HAVING count(DISTINCT label) = 2"""

HASHTAG_SENTIMENT_TREND_SQL = f"""WITH {POSTS_CTE},
used AS (
  SELECT CAST(date_trunc('week', posted_at) AS DATE) AS week_start, label,
         unnest(list_distinct(regexp_extract_all(replace({_NO_URLS}, '&#', '&'), '#([A-Za-z0-9_]+)', 1))) AS hashtag
  FROM posts WHERE posted_at IS NOT NULL),
weekly AS (SELECT week_start, hashtag, count(*) AS posts, avg(label) AS positive_share FROM used GROUP BY ALL)
SELECT w.week_start, w.hashtag, w.posts, coalesce(b.posts, 0) AS previous_posts, w.positive_share
FROM weekly w LEFT JOIN weekly b ON b.hashtag = w.hashtag AND b.week_start = w.week_start - 7"""


def _x_ln_x(x: str) -> str:
    return f"CASE WHEN {x} > 0 THEN ({x}) * ln({x}) ELSE 0 END"


# The log-likelihood ratio as a difference of entropies, from the rows per pair and label.
TELLING_WORD_PAIRS_SQL = f"""WITH {TERMS_CTE},
known AS (SELECT label, tokens FROM termed WHERE target IS NOT NULL),
total AS (SELECT count(*) FILTER (label = 0) AS t0, count(*) FILTER (label = 1) AS t1 FROM known),
held AS (SELECT label, unnest(list_distinct(list_transform(range(1, length(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]))) AS pair
         FROM known),
counts AS (SELECT pair, count(*) FILTER (label = 0) AS p0, count(*) FILTER (label = 1) AS p1 FROM held GROUP BY pair HAVING count(*) >= 5)
SELECT pair, p0 AS negative_posts, p1 AS positive_posts, greatest(0, round(2 * (
  {_x_ln_x("p0")} + {_x_ln_x("p1")} + {_x_ln_x("t0 - p0")} + {_x_ln_x("t1 - p1")} + {_x_ln_x("t0 + t1")}
  - {_x_ln_x("t0")} - {_x_ln_x("t1")} - {_x_ln_x("p0 + p1")} - {_x_ln_x("t0 + t1 - p0 - p1")}), 3)) AS g2
FROM counts, total"""

AUTHOR_POSTING_SESSIONS_SQL = f"""WITH {POSTS_CTE},
steps AS (SELECT *, CASE WHEN posted_at - lag(posted_at) OVER (PARTITION BY author ORDER BY posted_at) <= INTERVAL 30 MINUTE
                         THEN 0 ELSE 1 END AS opens
          FROM posts WHERE posted_at IS NOT NULL),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY author ORDER BY posted_at) AS session FROM steps)
SELECT author, min(posted_at) AS session_start, max(posted_at) AS session_end, count(*) AS posts,
       count(DISTINCT id) AS distinct_ids, avg(label) AS positive_share
FROM numbered GROUP BY author, session"""
