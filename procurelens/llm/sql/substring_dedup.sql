-- uses: document_words, repeated_words
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), '')) AS kept_sha256
FROM documents
LEFT JOIN (SELECT * FROM document_words LEFT JOIN repeated_words USING (doc_id, place)) USING (doc_id)
GROUP BY doc_id
