-- uses: flags_by_severity
SELECT position, severity, flag, vendor_name, detail FROM flags_by_severity
