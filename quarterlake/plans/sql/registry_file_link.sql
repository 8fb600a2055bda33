WITH {links}
SELECT url, arg_min(href, pos) AS href, url || arg_min(href, pos) AS csv_url
FROM links WHERE lower(href) LIKE '%.csv%' GROUP BY url
