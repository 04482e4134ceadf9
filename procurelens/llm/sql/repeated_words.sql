-- uses: document_words
SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place, true AS is_removed
FROM (
    SELECT doc_id, place
    FROM (
        SELECT *, string_agg(word, ' ') OVER thirteen AS passage
        FROM document_words
        WINDOW thirteen AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    )
    WHERE place + 12 <= n_words
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
)
