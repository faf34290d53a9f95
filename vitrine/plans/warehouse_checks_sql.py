"""Reference SQL (DuckDB dialect) stating what the warehouse checks return."""

from vitrine.plans.listings_sql import (
    FACT_MEMORY_SQL, FACT_MOTHERBOARD_SQL, FACT_PROCESSOR_SQL, FACT_VIDEO_CARD_SQL,
)



CHECK_FOREIGN_KEYS_SQL = """
SELECT id_memory, 'id_mark_fk' AS fk_column, id_mark_fk AS fk_value FROM memory_facts f
WHERE id_mark_fk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM brand_marks b WHERE b.id_mark = f.id_mark_fk)
UNION ALL
SELECT id_memory, 'id_site_fk', id_site_fk FROM memory_facts WHERE id_site_fk IS NOT NULL AND id_site_fk NOT IN (1, 2)
UNION ALL
SELECT id_memory, 'id_category_fk', id_category_fk FROM memory_facts
WHERE id_category_fk IS NOT NULL AND id_category_fk NOT IN (1, 2, 3, 4)"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'tb_fact_memory' AS table_name, 'id_memory' AS column_name, id_memory::VARCHAR AS bad_value, count(*) AS occurrences
FROM memory_facts GROUP BY id_memory HAVING count(*) > 1 OR id_memory IS NULL
UNION ALL
SELECT 'tb_dim_mark', 'id_mark', id_mark::VARCHAR, count(*) FROM brand_marks GROUP BY id_mark
HAVING count(*) > 1 OR id_mark IS NULL
UNION ALL
SELECT 'tb_dim_mark', 'name_mark', name_mark, count(*) FROM brand_marks WHERE name_mark IS NOT NULL
GROUP BY name_mark HAVING count(*) > 1"""

CASCADE_DELETE_SQL = """
SELECT * FROM memory_facts WHERE id_mark_fk IS NULL OR id_mark_fk NOT IN
  (SELECT id_mark FROM brand_marks WHERE name_mark IN ('KINGSTON', 'NOT_INFO') AND id_mark IS NOT NULL)"""

DUPLICATE_FACT_LOADS_SQL = """
SELECT min(id_memory) AS first_id, max(id_memory) AS last_id, count(*) AS copies, memory_name, uri, datacolect, value
FROM memory_facts
GROUP BY memory_name, mhz, ddr, gb, latency, value, uri, datacolect, id_category_fk, id_site_fk, id_mark_fk
HAVING count(*) >= 2"""

_KEYED_OBJECTS = """
k AS (SELECT bucket, object_key, split_part(object_key, '/', 1) AS site,
  try_strptime(regexp_extract(object_key, '^[^_]*_([^/]*)', 1), '%Y-%m-%d')::DATE AS data_collect,
  regexp_extract(object_key, '^[^/]*/[^/]*/([^/]*)\\.parquet/_SUCCESS$', 1) AS committed
  FROM lake_objects),
r AS (SELECT site, data_collect, count(*) AS object_count,
  count(DISTINCT committed) FILTER (WHERE committed IN ('placa_mae', 'memoria_k', 'processador_k', 'placa_video_k'))::INTEGER AS committed_tables
  FROM k WHERE bucket = 'silverzone' AND data_collect IS NOT NULL GROUP BY site, data_collect)
"""

PARTITION_READINESS_SQL = f"""WITH {_KEYED_OBJECTS}
SELECT site, data_collect, object_count, committed_tables, object_count >= 4 AS ready_by_count,
  committed_tables = 4 AS ready FROM r"""

LOAD_GATE_SQL = f"""WITH {_KEYED_OBJECTS},
days AS (SELECT DISTINCT data_collect FROM k WHERE data_collect IS NOT NULL),
m AS (SELECT d.data_collect, s.site FROM days d, (VALUES ('kabum'), ('pichau')) s(site)
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.site = s.site AND r.data_collect = d.data_collect AND r.committed_tables = 4))
SELECT d.data_collect, CASE WHEN count(m.site) = 0 THEN 'load' ELSE 'alert' END AS action,
  coalesce(string_agg(m.site, ',' ORDER BY m.site), '') AS missing_sites
FROM days d LEFT JOIN m ON d.data_collect = m.data_collect GROUP BY d.data_collect"""

_FACT_CHECK = """SELECT '{t}' AS fact_table, c.column_name, c.bad_value, f.uri, f.datacolect
FROM ({q}) f, LATERAL (VALUES {vals}) c(column_name, bad_value, bad) WHERE c.bad"""


def _check(table: str, sql: str, texts: dict, gb: bool = False) -> str:
    vals = [f"('{c}', {c}::VARCHAR, length({c}) > {n})" for c, n in texts.items()]
    vals.append("('value', value::VARCHAR, abs(value) >= 100000000)")
    if gb:
        vals.append("('gb', gb::VARCHAR, gb < -2147483648 OR gb > 2147483647)")
    return _FACT_CHECK.format(t=table, q=sql, vals=", ".join(vals))


CHECK_COLUMN_LIMITS_SQL = "\nUNION ALL\n".join([
    _check("tb_fact_memory", FACT_MEMORY_SQL, {"memory_name": 200, "uri": 255}),
    _check("tb_fact_processor", FACT_PROCESSOR_SQL, {"model": 255, "uri": 255}),
    _check("tb_fact_video_card", FACT_VIDEO_CARD_SQL, {"model": 255, "memory": 255, "uri": 255}, gb=True),
    _check("tb_fact_motherboard", FACT_MOTHERBOARD_SQL, {"socket": 255, "model": 255, "uri": 255}),
])
