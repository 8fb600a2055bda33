tags AS (
  SELECT url, list_filter(regexp_extract_all(html, '(?is)<a(?:\s(?:[^>"'']|"[^"]*"|''[^'']*'')*)?>'),
                          lambda t: regexp_matches(t, '(?is)^<a(?:[^>"'']|"[^"]*"|''[^'']*'')*?\shref\s*=\s*["'']')) AS with_href
  FROM listing_pages
),
links AS (
  SELECT url, CAST(i AS INTEGER) AS pos,
    CASE WHEN regexp_matches(with_href[i], '(?is)^<a(?:[^>"'']|"[^"]*"|''[^'']*'')*?\shref\s*=\s*"')
         THEN regexp_extract(with_href[i], '(?is)^<a(?:[^>"'']|"[^"]*"|''[^'']*'')*?\shref\s*=\s*"([^"]*)"', 1)
         ELSE regexp_extract(with_href[i], '(?is)^<a(?:[^>"'']|"[^"]*"|''[^'']*'')*?\shref\s*=\s*''([^'']*)''', 1) END AS href
  FROM (SELECT url, with_href, unnest(range(1, len(with_href) + 1)) AS i FROM tags)
),
latest AS (
  SELECT CAST(regexp_extract(l.href, '^([0-9])T(20[0-9]{2})\.zip', 2) AS INTEGER) AS ano,
         regexp_extract(l.href, '^([0-9])T(20[0-9]{2})\.zip', 1) || 'T' AS trimestre,
         y.page || l.href AS archive_url
  FROM (SELECT url || year || '/' AS page FROM (
          SELECT url, regexp_replace(href, '^/+|/+$', '', 'g') AS year FROM links WHERE url LIKE '%/contabil/')
        WHERE regexp_full_match(year, '20[0-9]{2}') ORDER BY year DESC LIMIT 3) y
  JOIN links l ON l.url = y.page
  WHERE regexp_matches(l.href, '^[0-9]T20[0-9]{2}\.zip')
  ORDER BY ano DESC, trimestre DESC, archive_url LIMIT 3
)
