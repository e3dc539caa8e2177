"""Naive DuckDB SQL reference implementations of some of the corpus queries."""

KEPT_WORDS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
              AS passage
    FROM placed
), judged AS (
    SELECT doc_id, word, place, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

CONTAINED_ITEMS = r"""
WITH spaced AS (
    SELECT is_item, id, regexp_replace(
        lower(text),
        '[\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}'
        || '\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}]',
        ' \0 ', 'g'
    ) AS text
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), split AS (
    SELECT is_item, id, regexp_extract_all(text, '[\pL\pM\pN]+') AS words FROM spaced
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM split WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(
        list_transform(range(1, len(words) - width + 2), lambda n: array_to_string(words[n : n + width - 1], ' '))
    ) AS shingle
    FROM split, widths
    WHERE NOT is_item OR width = least(len(words), 5)
), wanted AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share, min(shingle) AS phrase
    FROM shingles JOIN wanted USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING share >= 0.8
), judged AS (
    SELECT doc_id, item_id, share, len(string_split(phrase, ' ')) AS n_words,
           count(DISTINCT text) OVER (PARTITION BY phrase) AS n_texts,
           n_words = 5 OR (n_words >= 3 OR length(phrase) >= 20)
               AND n_texts <= (SELECT 10 + 0.0001 * count(*) FROM documents) AS is_leak
    FROM matches JOIN documents USING (doc_id)
)
SELECT doc_id, count(*) FILTER (is_leak) > 0 AS contaminated, count(*) FILTER (is_leak) AS n_items,
       coalesce(string_agg(item_id, ',' ORDER BY item_id) FILTER (is_leak), '') AS items,
       coalesce(max(share) FILTER (is_leak), 0) AS containment,
       coalesce(string_agg(concat_ws(':', item_id, n_texts), ',' ORDER BY item_id NULLS FIRST) FILTER (n_words < 5), '')
           AS short_items
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

INFILLING_DIGESTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256('7:' || doc_id), i, 8))::BIGINT) AS draws,
           list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts
    FROM documents
), cut AS (
    SELECT doc_id, whole, n,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
           coalesce(array_to_string(lines[1 : cuts[1]], ''), '') AS prefix,
           coalesce(array_to_string(lines[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(lines[cuts[2] + 1 : n], ''), '') AS suffix
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(prefix)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""
