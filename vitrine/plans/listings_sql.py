"""Reference SQL (DuckDB dialect) stating what the listing jobs return.

Each constant computes one job's result from the stored tables, registered as
views under their table names. Tests run them and compare the results with the
Spark jobs. They are written independently of the Spark code, directly from the
rules, so a mistake is unlikely to be made twice.
"""

# Unicode white space (the Java (?U)\s class) for RE2, which has no such class.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# Raw listings tagged with site, day, normalised title and the shop's price rule.
CLEAN_LISTINGS_CTE = f"""
tagged AS (
  SELECT source_path, category, name, value, link, landed_at,
    CASE WHEN contains(source_path, 'kabum_') THEN 'kabum'
         WHEN contains(source_path, 'pichau_') THEN 'pichau' END AS site,
    nullif(regexp_extract(source_path, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '') AS day_text,
    upper(regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g')) AS title
  FROM raw_listings),
clean AS (
  SELECT *, try_strptime(day_text, '%Y-%m-%d')::DATE AS data_collect,
    CASE site WHEN 'kabum' THEN TRY_CAST(regexp_replace(value, '[^0-9.]', '', 'g') AS DECIMAL(12,2))
              WHEN 'pichau' THEN TRY_CAST(value AS DECIMAL(12,2)) END AS price
  FROM tagged WHERE site IS NOT NULL),
accepted AS (
  SELECT * FROM clean WHERE day_text IS NOT NULL
    AND category IN ('memoria-ram', 'processadores', 'placa-de-video-vga', 'placas-mae'))
"""

CLEAN_RAW_LISTINGS_SQL = f"""WITH {CLEAN_LISTINGS_CTE}
SELECT source_path, site, data_collect, category, title, price, link, landed_at FROM clean"""

QUARANTINE_RAW_LISTINGS_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
reasons AS (
  SELECT *, CASE WHEN site IS NULL THEN 'unknown_site' WHEN day_text IS NULL THEN 'no_date'
    WHEN category IS NULL OR category NOT IN ('memoria-ram', 'processadores', 'placa-de-video-vga', 'placas-mae')
    THEN 'unknown_category' END AS reason FROM tagged)
SELECT source_path, category, name, value, link, landed_at, reason FROM reasons WHERE reason IS NOT NULL"""


def _txt(pattern: str) -> str:
    return f"CASE WHEN regexp_extract(title, '{pattern}', 1) = '' THEN 'NOT_INFO' ELSE regexp_extract(title, '{pattern}', 1) END"


def _num(pattern: str, typ: str) -> str:
    return f"TRY_CAST(CASE WHEN regexp_extract(title, '{pattern}', 1) = '' THEN '0' ELSE regexp_extract(title, '{pattern}', 1) END AS {typ})"


def _raw(pattern: str) -> str:
    return f"regexp_extract(title, '{pattern}', 1)"


_MEM_BRANDS = ("(KINGSTON|XPG|HUSKY|RISE MODE|KABUM!|CORSAIR|CRUCIAL|ADATA|LEXAR|OXY|NEOLOGIC|NTC|PEG|BRAZILPC|IOWAY|"
               "SEGOTEP|WIN MEMORY|KEEPDATA|HYPERX|PATRIOT|BEST MEMORY|KTROK|PROSMART|DALE7|PRIMETEK|REDRAGON|"
               "HIKVISION|EASY MEMORY|SAMSUNG|DELL)")
_MB_BRANDS = (r"(ASUS|MSI|GIGABYTE|ASROCK|AORUS|DUEX|AFOX|BIOSTAR|PCWARE|BLUECASE|BRAZIL\s?PC|ALLIGATOR\s?SHOP|"
              r"GOLINE|GOLDENTEC|LENOVO|BRX|OXY|REVENGER|ART\s?TECH)")
_VGA_BRANDS = "(AITEK|AMD|AFOX|ASROCK|PNY|NVIDIA|BRX|SAPPHIRE|REVENGER|PCYES)"
_CPU_BRAND = r"^(PROCESSADOR\s+[A-Za-z0-9_\s()/.\-]+)"

SILVER_MEMORY_SELECT = f"""SELECT site, data_collect, title AS memory_name, {_txt(_MEM_BRANDS)} AS name_mark,
  {_num(r'(\d+)MHZ', 'BIGINT')} AS mhz, TRY_CAST(regexp_extract(title, '(\\d+)GB', 1) AS BIGINT) AS gb,
  {_num(r'DDR(\d)', 'BIGINT')} AS ddr, {_num(r'CL(\d+)', 'BIGINT')} AS latency,
  price AS value, link AS uri, category
FROM accepted WHERE category = 'memoria-ram'"""

SILVER_PROCESSORS_SELECT = f"""SELECT site, data_collect, {_txt(_CPU_BRAND)} AS name_mark,
  {_txt(r'(CORE I\d|RYZEN \d)')} AS model, {_num(r'(\d+\.\d+)GHZ', 'DOUBLE')} AS frequency_base,
  {_num(r'(\d+)MB', 'BIGINT')} AS cache, price AS value, link AS uri, category
FROM accepted WHERE category = 'processadores'"""

SILVER_VIDEO_CARDS_SELECT = f"""SELECT site, data_collect, {_txt(_VGA_BRANDS)} AS name_mark,
  {_txt(r'((?:GT|RX|GTX|RTX|TUF|ROG)\s?\d{3,4}(?:XT|SUPER|OC|EVO|GAMING)?)')} AS model,
  {_num(r'(\d+)GB', 'BIGINT')} AS gb, {_txt('(GDDR6X|GDDR6|GDD5|GDDR 6| DDR5| DDR3)')} AS memory,
  price AS value, link AS uri, category
FROM accepted WHERE category = 'placa-de-video-vga'"""

SILVER_MOTHERBOARDS_SELECT = f"""SELECT site, data_collect, {_txt(_MB_BRANDS)} AS name_mark,
  {_txt(r'((?:TRX|[HBZXAGC])\d{2,3})')} AS model, {_txt(r'(LGA\s?\d{3,4}|AM\d\+?)')} AS socket,
  {_num(r'DDR(\d)', 'BIGINT')} AS ddr, price AS value, link AS uri, category
FROM accepted WHERE category = 'placas-mae'"""

SILVER_MEMORY_SQL = f"WITH {CLEAN_LISTINGS_CTE} {SILVER_MEMORY_SELECT}"
SILVER_PROCESSORS_SQL = f"WITH {CLEAN_LISTINGS_CTE} {SILVER_PROCESSORS_SELECT}"
SILVER_VIDEO_CARDS_SQL = f"WITH {CLEAN_LISTINGS_CTE} {SILVER_VIDEO_CARDS_SELECT}"
SILVER_MOTHERBOARDS_SQL = f"WITH {CLEAN_LISTINGS_CTE} {SILVER_MOTHERBOARDS_SELECT}"

PROCESSOR_EXTENDED_SPECS_SQL = f"""WITH {CLEAN_LISTINGS_CTE}
SELECT site, data_collect, link AS uri, title, {_raw(r'\((\d+\.\d+GHZ) MAX TURBO\)')} AS frequencia_turbo,
  {_raw('(\\d+ª GERAÇÃO)')} AS geracao, {_raw(r'(LGA\d+|AM\d+)')} AS socket
FROM accepted WHERE category = 'processadores'"""

VIDEO_CARD_BUS_WIDTH_SQL = f"""WITH {CLEAN_LISTINGS_CTE}
SELECT site, data_collect, link AS uri, title, {_raw(r'(\d+BITS)')} AS barramento
FROM accepted WHERE category = 'placa-de-video-vga'"""

ALL_SILVER_CTE = f"""{CLEAN_LISTINGS_CTE},
s_mem AS ({SILVER_MEMORY_SELECT}), s_cpu AS ({SILVER_PROCESSORS_SELECT}),
s_vga AS ({SILVER_VIDEO_CARDS_SELECT}), s_mb AS ({SILVER_MOTHERBOARDS_SELECT}),
s_all AS (
  SELECT 'tb_fact_memory' AS fact_table, site, data_collect, name_mark, uri, value FROM s_mem UNION ALL
  SELECT 'tb_fact_processor', site, data_collect, name_mark, uri, value FROM s_cpu UNION ALL
  SELECT 'tb_fact_video_card', site, data_collect, name_mark, uri, value FROM s_vga UNION ALL
  SELECT 'tb_fact_motherboard', site, data_collect, name_mark, uri, value FROM s_mb)
"""

_SITE_FK = "CASE WHEN coalesce(contains(s.uri, 'kabum'), false) THEN 1 ELSE 2 END::BIGINT"

FACT_MEMORY_SQL = f"""WITH {ALL_SILVER_CTE}
SELECT s.memory_name, s.mhz, s.ddr, s.gb, s.latency, s.value, s.uri, s.data_collect AS datacolect,
  1::BIGINT AS id_category_fk, {_SITE_FK} AS id_site_fk, b.id_mark AS id_mark_fk
FROM s_mem s JOIN brand_marks b ON s.name_mark = b.name_mark"""

FACT_PROCESSOR_SQL = f"""WITH {ALL_SILVER_CTE}
SELECT s.model, s.frequency_base, s.cache, s.value, s.uri, s.data_collect AS datacolect,
  2::BIGINT AS id_category_fk, {_SITE_FK} AS id_site_fk, b.id_mark AS id_mark_fk
FROM s_cpu s JOIN brand_marks b ON s.name_mark = b.name_mark"""

FACT_VIDEO_CARD_SQL = f"""WITH {ALL_SILVER_CTE}
SELECT s.model, s.gb, s.memory, s.value, s.uri, s.data_collect AS datacolect,
  3::BIGINT AS id_category_fk, {_SITE_FK} AS id_site_fk, b.id_mark AS id_mark_fk
FROM s_vga s JOIN brand_marks b ON s.name_mark = b.name_mark"""

FACT_MOTHERBOARD_SQL = f"""WITH {ALL_SILVER_CTE}
SELECT s.socket, s.ddr, s.model, s.value, s.uri, s.data_collect AS datacolect,
  4::BIGINT AS id_category_fk, {_SITE_FK} AS id_site_fk, b.id_mark AS id_mark_fk
FROM s_mb s JOIN brand_marks b ON s.name_mark = b.name_mark"""

UNMATCHED_BRAND_ROWS_SQL = f"""WITH {ALL_SILVER_CTE}
SELECT fact_table, site, data_collect, name_mark, uri, value FROM s_all s
WHERE NOT EXISTS (SELECT 1 FROM brand_marks b WHERE b.name_mark = s.name_mark)"""

BRAND_DIMENSION_SQL = f"WITH {ALL_SILVER_CTE} SELECT DISTINCT name_mark FROM s_all"

CATEGORY_DIMENSION_SQL = f"WITH {CLEAN_LISTINGS_CTE} SELECT DISTINCT category FROM clean"

SITE_KEY_MISMATCHES_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
k AS (SELECT site, data_collect, category, link,
  (CASE WHEN coalesce(contains(link, 'kabum'), false) THEN 1 ELSE 2 END) <> (CASE site WHEN 'kabum' THEN 1 ELSE 2 END) AS bad
  FROM clean)
SELECT site, data_collect, category, count(*) AS listings, count(*) FILTER (WHERE bad) AS mismatched,
  count(*) FILTER (WHERE bad AND link IS NULL) AS null_links
FROM k GROUP BY ALL HAVING count(*) FILTER (WHERE bad) > 0"""

_PRICED = "price IS NOT NULL AND link IS NOT NULL AND link <> 'Não encontrado'"

PRICE_HISTORY_DAILY_SQL = f"""WITH {CLEAN_LISTINGS_CTE}
SELECT site, link, data_collect, min(category) AS category, min(price) AS min_price, max(price) AS max_price,
  count(*) AS observations
FROM clean WHERE {_PRICED} GROUP BY site, link, data_collect"""

DAILY_PRICE_CHANGES_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
d AS (SELECT site, link, data_collect, min(price) AS price FROM clean WHERE {_PRICED} GROUP BY ALL),
l AS (SELECT *, lag(data_collect) OVER w AS prev_date, lag(price) OVER w AS prev_price FROM d
      WINDOW w AS (PARTITION BY site, link ORDER BY data_collect))
SELECT site, link, data_collect, prev_date, prev_price, price, (price - prev_price)::DECIMAL(13,2) AS change,
  CASE WHEN prev_price <> 0 THEN (price - prev_price)::DOUBLE / prev_price::DOUBLE END AS pct_change
FROM l WHERE prev_date IS NOT NULL AND price <> prev_price"""

CHEAPEST_SITE_BY_TITLE_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
k AS (SELECT regexp_replace(title, '{_WS}+', ' ', 'g') AS title_key, data_collect, site, price FROM clean
      WHERE title IS NOT NULL AND price IS NOT NULL
        AND category IN ('memoria-ram', 'processadores', 'placa-de-video-vga', 'placas-mae')),
g AS (SELECT title_key, data_collect, min(price) FILTER (WHERE site = 'kabum') AS kabum_price,
      min(price) FILTER (WHERE site = 'pichau') AS pichau_price FROM k GROUP BY ALL)
SELECT title_key, data_collect, kabum_price, pichau_price,
  CASE WHEN kabum_price < pichau_price THEN 'kabum' WHEN pichau_price < kabum_price THEN 'pichau' ELSE 'tie' END AS cheaper_site,
  abs(kabum_price - pichau_price)::DECIMAL(12,2) AS difference
FROM g WHERE kabum_price IS NOT NULL AND pichau_price IS NOT NULL"""

BRAND_PRICE_SUMMARY_SQL = """
SELECT b.id_mark, b.name_mark, date_trunc('month', try_strptime(f.datacolect, '%Y-%m-%d'))::DATE AS month,
  count(*) AS listings, min(f.value) AS min_value, avg(f.value::DOUBLE) AS avg_value, max(f.value) AS max_value
FROM memory_facts f JOIN brand_marks b ON f.id_mark_fk = b.id_mark
WHERE f.value IS NOT NULL AND try_strptime(f.datacolect, '%Y-%m-%d') IS NOT NULL
GROUP BY b.id_mark, b.name_mark, month"""

LISTING_LIFESPAN_SQL = f"""WITH {CLEAN_LISTINGS_CTE}
SELECT site, link, min(data_collect) AS first_seen, max(data_collect) AS last_seen,
  count(DISTINCT data_collect) AS days_seen, count(*) AS rows_seen, count(DISTINCT price) AS distinct_prices
FROM clean WHERE link IS NOT NULL AND link <> 'Não encontrado' GROUP BY site, link"""

MEMORY_PRICE_PER_GB_SQL = f"""WITH {CLEAN_LISTINGS_CTE}, s_mem AS ({SILVER_MEMORY_SELECT}),
p AS (SELECT ddr, data_collect, value::DOUBLE / gb::DOUBLE AS v FROM s_mem WHERE gb > 0 AND value > 0)
SELECT ddr, data_collect, count(*) AS listings, min(v) AS min_per_gb,
  quantile_disc(v, 0.5) AS median_per_gb, max(v) AS max_per_gb
FROM p GROUP BY ddr, data_collect"""

CATEGORY_DAILY_COUNTS_SQL = f"""WITH {CLEAN_LISTINGS_CTE}
SELECT site, data_collect, category, count(*) AS listings,
  count(*) FILTER (WHERE title IS NULL OR title = '') AS no_title,
  count(*) FILTER (WHERE price IS NULL) AS no_price,
  count(*) FILTER (WHERE link IS NULL OR link = 'Não encontrado') AS no_link,
  count(*) FILTER (WHERE landed_at::DATE > data_collect) AS late
FROM clean GROUP BY site, data_collect, category"""


# Every listing on every day from its first to its last, with the latest price known.
PRICE_INDEX_DAILY_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
daily AS (
  SELECT category, site, link, data_collect, min(price)::DOUBLE AS price FROM accepted
  WHERE price > 0 AND link <> 'Não encontrado' AND data_collect IS NOT NULL GROUP BY ALL),
days AS (
  SELECT category, data_collect, row_number() OVER (PARTITION BY category ORDER BY data_collect) AS n
  FROM (SELECT DISTINCT category, data_collect FROM daily)),
spans AS (SELECT category, site, link, min(data_collect) AS first, max(data_collect) AS last FROM daily GROUP BY ALL),
kept AS (
  SELECT s.category, s.site, s.link, d.data_collect, d.n,
    last_value(p.price IGNORE NULLS) OVER (PARTITION BY s.category, s.site, s.link ORDER BY d.n) AS price
  FROM spans s JOIN days d ON d.category = s.category AND d.data_collect BETWEEN s.first AND s.last
  LEFT JOIN daily p ON p.category = s.category AND p.site = s.site AND p.link = s.link AND p.data_collect = d.data_collect),
moves AS (
  SELECT b.category, b.data_collect, count(*) AS listings, count(a.price) AS matched, avg(ln(b.price / a.price)) AS move
  FROM kept b LEFT JOIN kept a ON a.category = b.category AND a.site = b.site AND a.link = b.link AND a.n = b.n - 1 GROUP BY ALL)
SELECT category, data_collect, listings, matched,
  100 * exp(sum(coalesce(move, 0)) OVER (PARTITION BY category ORDER BY data_collect)) AS price_index FROM moves"""

EXTRACTION_ALERTS_SQL = f"""WITH {CLEAN_LISTINGS_CTE},
dated AS (SELECT * FROM accepted WHERE data_collect IS NOT NULL),
places AS (
  SELECT * FROM (VALUES ('kabum'), ('pichau')) s(site),
    (VALUES ('memoria-ram'), ('processadores'), ('placa-de-video-vga'), ('placas-mae')) c(category),
    (SELECT DISTINCT data_collect FROM dated)),
counts AS (
  SELECT p.site, p.category, p.data_collect, count(d.source_path) AS listings, count(CASE WHEN d.title <> '' THEN 1 END) AS titles,
    count(CASE WHEN d.price > 0 THEN 1 END) AS prices, count(CASE WHEN d.link <> 'Não encontrado' THEN 1 END) AS links
  FROM places p LEFT JOIN dated d USING (site, category, data_collect) GROUP BY ALL),
measured AS (UNPIVOT counts ON listings, titles, prices, links INTO NAME measure VALUE found),
compared AS (
  SELECT *, median(found) OVER earlier AS usual, count(*) OVER earlier AS n FROM measured
  WINDOW earlier AS (PARTITION BY site, category, measure ORDER BY data_collect ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT site, category, data_collect, measure, found, usual::BIGINT AS usual FROM compared WHERE n = 7 AND found * 2 < usual"""
