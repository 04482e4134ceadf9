-- uses: flags_by_run
SELECT * EXCLUDE run FROM flags_by_run WHERE run = 'exported'
