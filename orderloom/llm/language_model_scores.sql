WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
),
trigrams AS (
    SELECT doc_id, place, lag(w, 2, '') OVER along AS u, lag(w, 1, '') OVER along AS v, w
    FROM (SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER (PARTITION BY u, v, w) - count(*) OVER (PARTITION BY doc_id, u, v, w) AS three,
        count(*) OVER (PARTITION BY v, w) - count(*) OVER (PARTITION BY doc_id, v, w) AS two,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY doc_id, w) AS one,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS words,
        count(*) FILTER (place = 1) OVER () - 1 AS starts
    FROM trigrams
),
scored AS (
    SELECT doc_id, (three = 0)::INT + (two = 0)::INT AS backoffs,
        CASE
            WHEN three > 0 THEN three / lag(two, 1, starts) OVER along
            WHEN two > 0 THEN 0.4::DOUBLE * two / lag(one, 1, starts) OVER along
            ELSE 0.16::DOUBLE * greatest(one, 1) / greatest(words, 1)
        END AS score
    FROM elsewhere
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
