-- uses: document_shingles, similar_documents
WITH RECURSIVE reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, step.other_id
    FROM reachable JOIN similar_documents step ON step.doc_id = reachable.other_id
)
SELECT doc_id, (SELECT count(*) FROM document_shingles own WHERE own.doc_id = reachable.doc_id) AS n_shingles,
    min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM reachable
GROUP BY doc_id
