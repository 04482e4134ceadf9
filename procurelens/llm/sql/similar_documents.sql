-- uses: document_shingles
SELECT ours.doc_id, theirs.doc_id AS other_id
FROM document_shingles ours
JOIN document_shingles theirs USING (shingle)
GROUP BY ours.doc_id, theirs.doc_id, ours.n_shingles, theirs.n_shingles
HAVING 100 * count(*) >= 85 * (ours.n_shingles + theirs.n_shingles - count(*))
