"""Reference SQL (DuckDB) for the extract reader and the backfill requests.

The raw tables are registered as views under their own names; the tests compare
these results with the Spark queries.
"""

from __future__ import annotations

from pricestar.operators.reference_sql import (ACCEPTED_PRICE_ROWS_CTE,
                                               JUDGED_DOCUMENTS_CTE, STAR_CTE,
                                               lenient_sql, strict_sql)

# Header line of a landed extract, as in :mod:`pricestar.sources.extracts`.
_HEADER = "date,id_provinsi,id_komoditas,harga_rata_rata,het,disparitas_het,status"


# RE2 (DuckDB's regex engine) has no look-ahead, so cells are split by walking
# the line: a comma splits only when an even number of quotes precede it.
EXTRACT_CELLS_CTE = f"""
chars AS (
  SELECT extract_id, line_no, line, generate_subscripts(string_split(line, ''), 1) AS i,
         unnest(string_split(line, '')) AS ch
  FROM price_extracts WHERE line <> '' AND line <> '{_HEADER}'
),
marked AS (
  SELECT *, sum(CASE WHEN ch = '"' THEN 1 ELSE 0 END) OVER w AS quotes
  FROM chars WINDOW w AS (PARTITION BY extract_id, line_no, line ORDER BY i
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
seps AS (
  SELECT extract_id, line_no, line,
         list(i ORDER BY i) FILTER (WHERE ch = ',' AND quotes % 2 = 0) AS commas
  FROM marked GROUP BY extract_id, line_no, line
),
lines AS (
  SELECT extract_id, line_no, line,
         list_transform(
           list_zip([0] || coalesce(commas, []), coalesce(commas, []) || [length(line) + 1]),
           lambda p: substr(line, p[1] + 1, p[2] - p[1] - 1)) AS cells
  FROM seps
),
cells AS (
  SELECT extract_id, line_no, line, len(cells) AS n,
         list_transform(cells, lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"')
                                              AND ends_with(c, '"')
                                         THEN substr(c, 2, length(c) - 2) ELSE c END) AS u
  FROM lines
),
typed AS (
  SELECT extract_id, line_no, line, n,
         nullif(u[1], '') AS c1, nullif(u[2], '') AS c2, nullif(u[3], '') AS c3,
         nullif(u[4], '') AS c4, nullif(u[5], '') AS c5, nullif(u[6], '') AS c6,
         nullif(u[7], '') AS c7
  FROM cells
),
scan AS (
  SELECT extract_id, line_no, line, n, c1, c2, c3, c4, c5, c6, c7,
    CASE WHEN regexp_full_match(c1, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(c1, '%Y-%m-%d')::DATE END AS obs_date,
    CASE WHEN regexp_full_match(c2, '[+-]?[0-9]+') THEN TRY_CAST(c2 AS INTEGER) END AS area_id,
    CASE WHEN regexp_full_match(c3, '[+-]?[0-9]+') THEN TRY_CAST(c3 AS INTEGER) END AS commodity_id,
    CASE WHEN regexp_full_match(c4, '[+-]?[0-9]+') THEN TRY_CAST(c4 AS INTEGER) END AS avg_price,
    c5 AS ceiling_text,
    CASE WHEN regexp_full_match(c6, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(c6 AS DOUBLE) END AS disparity_pct,
    c7 AS color
  FROM typed
),
csv AS (
  SELECT *, (n <> 7 OR (c1 IS NOT NULL AND obs_date IS NULL)
             OR (c2 IS NOT NULL AND area_id IS NULL) OR (c3 IS NOT NULL AND commodity_id IS NULL)
             OR (c4 IS NOT NULL AND avg_price IS NULL)
             OR (c6 IS NOT NULL AND disparity_pct IS NULL)) AS malformed
  FROM scan
)"""

CSV_ROWS_SQL = f"""WITH {EXTRACT_CELLS_CTE}
SELECT extract_id, line_no, obs_date, area_id, commodity_id, avg_price, ceiling_text,
       disparity_pct, color, malformed, CASE WHEN malformed THEN line END AS corrupt_line
FROM csv"""

REQUEST_DAYS_CTE = """
days AS (
  SELECT request_id, level_id, commodity_id, requested_at,
         unnest(generate_series(start_date, coalesce(end_date, start_date), INTERVAL 1 DAY))::DATE
           AS obs_day
  FROM price_requests WHERE coalesce(end_date, start_date) >= start_date
)"""

REQUEST_DAYS_SQL = f"""WITH {REQUEST_DAYS_CTE}
SELECT request_id, level_id, commodity_id, obs_day, strftime(obs_day, '%d/%m/%Y') AS period_date
FROM days"""

RESUME_LIST_SQL = f"""WITH {REQUEST_DAYS_CTE}, {JUDGED_DOCUMENTS_CTE.lstrip()},
wanted AS (
  SELECT level_id, commodity_id, strftime(obs_day, '%d/%m/%Y') AS period_date,
         min(obs_day) AS obs_day, min(requested_at)::TIMESTAMP AS first_requested_at
  FROM days GROUP BY 1, 2, 3
),
tries AS (
  SELECT level_id, commodity_id, period_date, count(*) AS attempts,
         count(*) FILTER (WHERE reason IS NULL) AS ok
  FROM judged GROUP BY ALL
)
SELECT w.level_id, w.commodity_id, w.period_date, w.obs_day,
       coalesce(t.attempts, 0) AS attempts, w.first_requested_at
FROM wanted w LEFT JOIN tries t USING (level_id, commodity_id, period_date)
WHERE coalesce(t.ok, 0) = 0"""

CEILING_TEXTS_SQL = f"""WITH {ACCEPTED_PRICE_ROWS_CTE}, {EXTRACT_CELLS_CTE.lstrip()},
texts AS (
  SELECT ceiling_text FROM a_rows UNION ALL SELECT ceiling_text FROM csv
)
SELECT ceiling_text, count(*) AS occurrences, {lenient_sql('ceiling_text')} AS lenient_price,
       {strict_sql('ceiling_text')} AS strict_price
FROM texts WHERE ceiling_text IS NOT NULL GROUP BY ceiling_text"""

EXTRACT_DOCUMENT_DIFF_SQL = f"""WITH {STAR_CTE}, {EXTRACT_CELLS_CTE.lstrip()},
e AS (
  SELECT obs_date, area_id, commodity_id, min(avg_price) AS extract_price FROM csv
  WHERE obs_date IS NOT NULL AND area_id IS NOT NULL AND commodity_id IS NOT NULL
    AND avg_price IS NOT NULL GROUP BY ALL
),
d AS (
  SELECT obs_date, area_id, commodity_id, min(avg_price) AS document_price FROM r_prov
  WHERE obs_date IS NOT NULL AND area_id IS NOT NULL AND commodity_id IS NOT NULL
    AND avg_price IS NOT NULL GROUP BY ALL
)
SELECT obs_date, area_id, commodity_id, extract_price, document_price,
       extract_price = document_price AS equal
FROM e JOIN d USING (obs_date, area_id, commodity_id)"""

EXTRACT_FACT_SQL = f"""WITH {EXTRACT_CELLS_CTE},
c AS (
  SELECT *, {lenient_sql('ceiling_text')} AS ceiling_price,
         CASE color WHEN 'green' THEN 1 WHEN 'yellow' THEN 2 WHEN 'red' THEN 3 END AS status_id,
         CASE WHEN area_id = 1006 THEN 'country' WHEN area_id > 1006 THEN 'zone'
              ELSE 'province' END AS area_level
  FROM csv
),
d AS (
  SELECT obs_date, dense_rank() OVER (ORDER BY obs_date)::INT AS date_id
  FROM (SELECT DISTINCT obs_date FROM c WHERE obs_date IS NOT NULL)
)
SELECT extract_id, line_no, area_level, area_id, commodity_id, avg_price, ceiling_price,
       disparity_pct, date_id, status_id::INT AS status_id
FROM c LEFT JOIN d USING (obs_date)"""

INCREMENTAL_FACT_SQL = f"""WITH {EXTRACT_CELLS_CTE}, {STAR_CTE.lstrip()},
ext AS (
  SELECT *, {lenient_sql('ceiling_text')} AS ceiling_price,
         CASE color WHEN 'green' THEN 1 WHEN 'yellow' THEN 2 WHEN 'red' THEN 3 END AS status_id,
         CASE WHEN area_id = 1006 THEN 'country' WHEN area_id > 1006 THEN 'zone'
              ELSE 'province' END AS area_level
  FROM csv
),
ext_dates AS (
  SELECT obs_date, dense_rank() OVER (ORDER BY obs_date)::INT AS date_id
  FROM (SELECT DISTINCT obs_date FROM ext WHERE obs_date IS NOT NULL)
),
new_dates AS (
  SELECT obs_date, ((SELECT coalesce(max(date_id), 0) FROM ext_dates)
                    + dense_rank() OVER (ORDER BY obs_date))::INT AS date_id
  FROM (SELECT DISTINCT obs_date FROM clean WHERE obs_date IS NOT NULL
        EXCEPT SELECT obs_date FROM ext_dates)
),
all_dates AS (SELECT * FROM ext_dates UNION ALL SELECT * FROM new_dates),
replaced AS (SELECT DISTINCT request_commodity_id AS commodity_id, obs_day AS obs_date FROM clean),
kept AS (
  SELECT e.* FROM ext e
  WHERE NOT EXISTS (SELECT 1 FROM replaced r
                    WHERE r.commodity_id = e.commodity_id AND r.obs_date = e.obs_date)
)
SELECT k.area_level, k.area_id, k.commodity_id, k.avg_price, k.ceiling_price, k.disparity_pct,
       d.date_id, k.status_id::INT AS status_id, k.obs_date, 'extract' AS source
FROM kept k LEFT JOIN ext_dates d USING (obs_date)
UNION ALL
SELECT c.area_level, c.area_id, c.commodity_id, c.avg_price, c.ceiling_price, c.disparity_pct,
       d.date_id,
       CASE c.status WHEN 'Aman' THEN 1 WHEN 'Waspada' THEN 2 WHEN 'Intervensi' THEN 3 END::INT,
       c.obs_date, 'document'
FROM clean c LEFT JOIN all_dates d USING (obs_date)"""
