-- uses: scorecard_by_run
SELECT * EXCLUDE run FROM scorecard_by_run WHERE run = 'exported'
