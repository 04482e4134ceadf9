-- uses: reconciled_by_run
SELECT * FROM reconciled_by_run WHERE run = 'exported'
