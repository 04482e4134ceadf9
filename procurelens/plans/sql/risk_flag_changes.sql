-- uses: flags_by_run
SELECT * EXCLUDE run, if(run = 'merged', 'raised', 'cleared') AS change_type
FROM flags_by_run
QUALIFY count(*) OVER (PARTITION BY flag, vendor_id) = 1
