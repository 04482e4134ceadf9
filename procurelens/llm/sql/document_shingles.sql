-- uses: document_words
SELECT *, count(*) OVER (PARTITION BY doc_id) AS n_shingles
FROM (
    SELECT DISTINCT doc_id,
        translate(string_agg(word, ' ') OVER five, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS shingle
    FROM document_words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR place + 4 <= n_words
)
