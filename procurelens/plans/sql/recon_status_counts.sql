-- uses: reconciled
SELECT (row_number() OVER (ORDER BY count(*) DESC, recon_status))::INTEGER AS position, recon_status,
    count(*) AS invoice_count
FROM reconciled
GROUP BY recon_status
