WITH {links}
SELECT ano, trimestre, archive_url, trimestre || CAST(ano AS VARCHAR) || '.zip' AS archive_name FROM latest
WHERE trimestre || CAST(ano AS VARCHAR) || '.zip' NOT IN (SELECT archive_name FROM archive_log)
