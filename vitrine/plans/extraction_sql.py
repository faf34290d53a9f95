"""Reference SQL (DuckDB dialect) for the page jobs whose result SQL can state."""

CRAWL_FRONTIER_SQL = """
WITH c AS (SELECT DISTINCT category FROM listing_pages)
SELECT 'kabum' AS site, category, p::INTEGER AS page_no,
  'https://www.kabum.example/hardware/' ||
  CASE lower(category) WHEN 'placas-mae' THEN 'placas-mae' WHEN 'placa-de-video-vga' THEN 'placa-de-video-vga'
       WHEN 'processadores' THEN 'processadores' ELSE 'memoria-ram' END ||
  '?page_number=' || p || '&page_size=100&facet_filters=&sort=most_searched' AS url
FROM c, range(1, 6) r(p)
UNION ALL
SELECT 'pichau', category, p::INTEGER,
  'https://www.pichau.example/hardware/' ||
  CASE lower(category) WHEN 'placas-mae' THEN 'placa-m-e' WHEN 'placa-de-video-vga' THEN 'placa-de-video'
       WHEN 'processadores' THEN 'processadores' ELSE 'memorias' END || '?page=' || p
FROM c, range(1, 4) r(p)"""
