"""Independent DuckDB SQL reference implementations of three queries, used to test their results."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asker.vec_id AS query_id, item.vec_id,
           list_dot_product(asker.vector, item.vector)::BIGINT AS score
    FROM vectors asker JOIN vectors item ON asker.vec_id <> item.vec_id
    WHERE asker.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

_WORDS_CTE = r"""
split AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
)"""

SUBSTRING_DEDUP = f"""
WITH {_WORDS_CTE}, windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

QUALITY_RESULTS = rf"""
WITH {_WORDS_CTE}, windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeats)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           list_filter(split(text, chr(10)), lambda x: regexp_matches(x, '[^\x20\x09-\x0D]'))
               AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           len(list_filter(list_zip(words, words[2:]), lambda x: x[1] = x[2])) AS stutters,
           len(list_filter(words, lambda x: regexp_full_match(x, '[[:punct:]0-9]+'))) AS letterless,
           len(list_filter(words, lambda x: regexp_full_match(x, '[^a-z]*[A-Z][^a-z]*')))
               AS capitals
    FROM split LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND n_dup_lines <= 0.4 * len(lines) AND stutters <= 0.4 * n_words
           AND n_symbols <= 0.1 * n_words AND letterless <= 0.5 * n_words
           AND capitals <= 0.4 * n_words AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM measured
"""
