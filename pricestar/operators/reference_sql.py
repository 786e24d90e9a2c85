"""Reference SQL (DuckDB) stating what the price and order queries return.

Each constant computes one query's result from the raw tables, registered as
views under their own names.  The tests run them in DuckDB and compare with the
Spark results; they are written for clarity, not speed.  Shared steps (judging
documents, picking the current fetch, flattening) are common table expressions
composed below.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared steps

_INT_OK = "lambda x: json_type(x) IN ('UBIGINT', 'BIGINT', 'NULL')"

JUDGED_DOCUMENTS_CTE = f"""
docs AS (
  SELECT d.*,
         CASE WHEN d.body IS NOT NULL AND json_valid(d.body)
                   AND json_type(d.body::JSON) = 'OBJECT' THEN d.body::JSON END AS j
  FROM price_documents d
),
judged AS (
  SELECT docs.*,
    CASE
      WHEN http_status IS DISTINCT FROM 200 OR body IS NULL THEN 'fetch_error'
      WHEN j IS NULL THEN 'malformed_json'
      WHEN json_type(j, '$.data') IS DISTINCT FROM 'ARRAY'
           OR json_array_length(j, '$.data') = 0 THEN 'no_data'
      WHEN json_type(j, '$.request_data.setting_harga') IS DISTINCT FROM 'ARRAY'
           OR json_array_length(j, '$.request_data.setting_harga') = 0
           OR json_array_length(j, '$.request_data.setting_harga') - 1
              <> CASE WHEN json_type(j, '$.detail.zona') = 'ARRAY'
                      THEN json_array_length(j, '$.detail.zona') ELSE 0 END
        THEN 'zone_mismatch'
      WHEN NOT (
        coalesce(list_bool_and(list_transform(
          json_extract(j, '$.request_data.setting_harga[*].id'), {_INT_OK})), true)
        AND coalesce(list_bool_and(list_transform(
          json_extract(j, '$.request_data.setting_harga[*].komoditas_id'), {_INT_OK})), true)
        AND coalesce(list_bool_and(list_transform(
          json_extract(j, '$.data[*].province_id'), {_INT_OK})), true)
        AND coalesce(list_bool_and(list_transform(
          json_extract(j, '$.data[*].commodity_id'), {_INT_OK})), true)
        AND coalesce(list_bool_and(list_transform(
          json_extract(j, '$.data[*].rata_rata_geometrik'), {_INT_OK})), true)
        AND coalesce(list_bool_and(list_transform(
          json_extract(j, '$.detail.zona[*].rata_rata'), {_INT_OK})), true)
        AND coalesce(json_type(j, '$.detail.hargaratarata'), 'NULL')
            IN ('UBIGINT', 'BIGINT', 'NULL')
      ) THEN 'bad_number'
    END AS reason
  FROM docs
),
accepted AS (SELECT * FROM judged WHERE reason IS NULL),
latest AS (
  SELECT level_id, commodity_id, period_date,
         CASE WHEN regexp_full_match(period_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN try_strptime(period_date, '%d/%m/%Y')::DATE END AS obs_day,
         max({{'f': fetched_at, 'd': doc_id}}) FILTER (WHERE reason IS NULL) AS w,
         count(*) AS fetches,
         count(*) FILTER (WHERE reason IS NULL) AS accepted_fetches
  FROM judged GROUP BY level_id, commodity_id, period_date
  HAVING count(*) FILTER (WHERE reason IS NULL) > 0
),
cur AS (
  SELECT a.*, l.obs_day FROM accepted a JOIN latest l ON a.doc_id = l.w.d
),
retail AS (SELECT * FROM cur WHERE level_id = 3)"""


def _iso(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END")


def _int(expr: str) -> str:
    return f"TRY_CAST(json_extract_string({expr}) AS INTEGER)"


def _dbl(j: str, path: str) -> str:
    return (f"CASE WHEN json_type({j}, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
            f"THEN json_extract({j}, '{path}')::DOUBLE END")


def price_rows_cte(src: str, name: str) -> str:
    """Province, zone and country rows of the documents in CTE ``src``."""
    first_date = _iso("json_extract_string(s.j, '$.data[0].date')")
    return f"""
{name}_prov AS (
  SELECT s.doc_id, s.level_id, s.fetched_at, s.commodity_id AS request_commodity_id,
         {'s.obs_day' if src != 'accepted' else 'NULL::DATE'} AS obs_day,
         (e.key::INT + 1) AS position, NULL::INT AS zone, NULL::INT AS source_id,
         'province' AS area_level,
         {_iso("json_extract_string(e.value, '$.date')")} AS obs_date,
         {_int("e.value, '$.province_id'")} AS area_id,
         {_int("e.value, '$.commodity_id'")} AS commodity_id,
         {_int("e.value, '$.rata_rata_geometrik'")} AS avg_price,
         json_extract_string(e.value, '$.hpp_hap') AS ceiling_text,
         {_dbl('e.value', '$.hpp_hap_percentage')} AS disparity_pct,
         json_extract_string(e.value, '$.map_color') AS color
  FROM {src} s, json_each(s.j, '$.data') e
),
{name}_zone AS (
  SELECT s.doc_id, s.level_id, s.fetched_at, s.commodity_id AS request_commodity_id,
         {'s.obs_day' if src != 'accepted' else 'NULL::DATE'} AS obs_day,
         NULL::INT AS position, (z.key::INT + 1) AS zone,
         {_int("st.value, '$.id'")} AS source_id, 'zone' AS area_level,
         {first_date} AS obs_date, (1006 + z.key::INT + 1) AS area_id,
         {_int("st.value, '$.komoditas_id'")} AS commodity_id,
         {_int("z.value, '$.rata_rata'")} AS avg_price,
         json_extract_string(st.value, '$.harga_provinsi') AS ceiling_text,
         {_dbl('z.value', '$.hpp_hap_percentage')} AS disparity_pct,
         json_extract_string(z.value, '$.hpp_hap_color_gap') AS color
  FROM {src} s, json_each(s.j, '$.detail.zona') z, json_each(s.j, '$.request_data.setting_harga') st
  WHERE st.key = z.key
),
{name}_nat AS (
  SELECT s.doc_id, s.level_id, s.fetched_at, s.commodity_id AS request_commodity_id,
         {'s.obs_day' if src != 'accepted' else 'NULL::DATE'} AS obs_day,
         NULL::INT AS position, NULL::INT AS zone,
         {_int("s.j, '$.request_data.setting_harga[#-1].id'")} AS source_id,
         'country' AS area_level, {first_date} AS obs_date,
         {_int("s.j, '$.request_data.setting_harga[#-1].id'")} AS area_id,
         {_int("s.j, '$.request_data.setting_harga[#-1].komoditas_id'")} AS commodity_id,
         {_int("s.j, '$.detail.hargaratarata'")} AS avg_price,
         json_extract_string(s.j, '$.detail.hpp_hap') AS ceiling_text,
         {_dbl('s.j', '$.detail.hpp_hap_percentage')} AS disparity_pct,
         json_extract_string(s.j, '$.detail.map_color') AS color
  FROM {src} s
),
{name}_rows AS (
  SELECT * FROM {name}_prov UNION ALL SELECT * FROM {name}_zone
  UNION ALL SELECT * FROM {name}_nat
)"""


_LENIENT = ("CASE WHEN regexp_full_match(trim(replace({t}, '.', '')), '[+-]?[0-9]+') "
            "THEN TRY_CAST(trim(replace({t}, '.', '')) AS INTEGER) END")
_STRICT = ("CASE WHEN regexp_full_match(trim({t}), '([0-9]+|[0-9]{{1,3}}(\\.[0-9]{{3}})+)') "
           "THEN TRY_CAST(replace(trim({t}), '.', '') AS INTEGER) END")
_LABEL = ("CASE {c} WHEN 'green' THEN 'Aman' WHEN 'yellow' THEN 'Waspada' "
          "WHEN 'red' THEN 'Intervensi' ELSE 'tidak diketahui' END")


def lenient_sql(t: str) -> str:
    return _LENIENT.format(t=t)


def strict_sql(t: str) -> str:
    return _STRICT.format(t=t)


STAR_CTE = JUDGED_DOCUMENTS_CTE + "," + price_rows_cte("retail", "r") + f""",
clean AS (
  SELECT *, {lenient_sql('ceiling_text')} AS ceiling_price,
         {_LABEL.format(c='color')} AS status
  FROM r_rows
),
dim_date AS (
  SELECT dense_rank() OVER (ORDER BY obs_date)::INT AS date_id, obs_date,
         month(obs_date)::INT AS month, day(obs_date)::INT AS day_of_month,
         (dayofweek(obs_date) + 1)::INT AS day_of_week
  FROM (SELECT DISTINCT obs_date FROM clean WHERE obs_date IS NOT NULL)
),
fact AS (
  SELECT c.*, d.date_id,
         CASE c.status WHEN 'Aman' THEN 1 WHEN 'Waspada' THEN 2
                       WHEN 'Intervensi' THEN 3 END::INT AS status_id
  FROM clean c LEFT JOIN dim_date d ON c.obs_date = d.obs_date
),
series AS (
  SELECT area_id, commodity_id, obs_date,
         arg_min({{'avg_price': avg_price, 'ceiling_price': ceiling_price,
                   'disparity_pct': disparity_pct, 'status_id': status_id}},
                 (avg_price, status_id IS NULL, status_id, ceiling_price IS NULL,
                  ceiling_price, disparity_pct IS NULL, disparity_pct)) AS v
  FROM fact
  WHERE area_level = 'province' AND date_id IS NOT NULL AND area_id IS NOT NULL
        AND avg_price IS NOT NULL
  GROUP BY area_id, commodity_id, obs_date
),
ps AS (
  SELECT area_id, commodity_id, obs_date, v.avg_price AS avg_price,
         v.ceiling_price AS ceiling_price, v.disparity_pct AS disparity_pct,
         v.status_id AS status_id
  FROM series
)"""

_CAT = """
cats AS (
  SELECT c.*, CASE WHEN c.body IS NOT NULL AND json_valid(c.body)
                        AND json_type(c.body::JSON) = 'OBJECT' THEN c.body::JSON END AS j
  FROM catalog_documents c
),
cat_rows AS (
  SELECT c.doc_id, c.catalog, c.fetched_at, (e.key::INT + 1) AS position,
         TRY_CAST(CASE WHEN json_type(e.value, '$.id') IN ('UBIGINT', 'BIGINT')
                       THEN json_extract_string(e.value, '$.id') END AS INTEGER) AS id,
         json_extract_string(e.value, '$.nama') AS nama,
         json_extract_string(e.value, '$.is_produsen') AS is_produsen,
         json_extract_string(e.value, '$.secctor_id_desc') AS sector
  FROM cats c, json_each(c.j, '$.data') e
  WHERE c.http_status = 200 AND json_type(c.j, '$.data') = 'ARRAY'
),
prov_cat AS (SELECT * FROM cat_rows WHERE catalog = 'provinces'),
comm_cat AS (SELECT * FROM cat_rows WHERE catalog = 'commodities'),
dim_commodity AS (
  SELECT id AS commodity_id, nama AS commodity_name, sector AS sector_name
  FROM comm_cat WHERE doc_id = (SELECT max({'f': fetched_at, 'd': doc_id}).d FROM comm_cat)
),
area_cat AS (
  SELECT id AS area_id, nama AS area_name, is_produsen AS is_producer, 'y' AS is_province
  FROM prov_cat WHERE doc_id = (SELECT max({'f': fetched_at, 'd': doc_id}).d FROM prov_cat)
)"""

# ---------------------------------------------------------------- documents

DOCUMENT_VERDICTS_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE}
SELECT doc_id, reason IS NULL AS accepted, reason FROM judged"""

LATEST_DOCUMENTS_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE}
SELECT level_id, commodity_id, period_date, obs_day, w.d AS doc_id,
       w.f::TIMESTAMP AS fetched_at, fetches, accepted_fetches
FROM latest"""

ACCEPTED_PRICE_ROWS_CTE = JUDGED_DOCUMENTS_CTE + "," + price_rows_cte("accepted", "a")

PROVINCE_PRICE_ROWS_SQL = f"""WITH {ACCEPTED_PRICE_ROWS_CTE}
SELECT doc_id, position, level_id, area_level, obs_date, area_id, commodity_id, avg_price,
       ceiling_text, disparity_pct, color FROM a_prov"""

ZONE_PRICE_ROWS_SQL = f"""WITH {ACCEPTED_PRICE_ROWS_CTE}
SELECT doc_id, zone, source_id, level_id, area_level, obs_date, area_id, commodity_id,
       avg_price, ceiling_text, disparity_pct, color FROM a_zone"""

NATIONAL_PRICE_ROWS_SQL = f"""WITH {ACCEPTED_PRICE_ROWS_CTE}
SELECT doc_id, level_id, area_level, obs_date, area_id, commodity_id, avg_price,
       ceiling_text, disparity_pct, color FROM a_nat"""

STATUS_LEGEND_ROWS_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE}
SELECT doc_id, 1 AS status_id, 'Aman' AS status,
       json_extract_string(j, '$.detail.status.status_aman') AS legend FROM accepted
UNION ALL
SELECT doc_id, 2, 'Waspada', json_extract_string(j, '$.detail.status.status_waspada')
FROM accepted
UNION ALL
SELECT doc_id, 3, 'Intervensi', json_extract_string(j, '$.detail.status.status_intervensi')
FROM accepted"""

AREA_CATALOG_ROWS_SQL = f"""WITH {_CAT}
SELECT doc_id, fetched_at::TIMESTAMP AS fetched_at, id AS area_id, nama AS area_name,
       is_produsen AS is_producer FROM prov_cat"""

COMMODITY_CATALOG_ROWS_SQL = f"""WITH {_CAT}
SELECT doc_id, fetched_at::TIMESTAMP AS fetched_at, id AS commodity_id,
       nama AS commodity_name, sector AS sector_name FROM comm_cat"""

CURRENT_PRICE_ROWS_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE}, {price_rows_cte("cur", "c")}
SELECT doc_id, level_id, area_level, obs_date, area_id, commodity_id, avg_price,
       ceiling_text, disparity_pct, color FROM c_rows"""

CLEAN_PRICE_ROWS_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE}, {price_rows_cte("cur", "c")}
SELECT doc_id, level_id, area_level, obs_date, area_id, commodity_id, avg_price,
       ceiling_text, disparity_pct, color, {lenient_sql('ceiling_text')} AS ceiling_price,
       {_LABEL.format(c='color')} AS status
FROM c_rows"""

# ---------------------------------------------------------------- star schema

DATE_DIMENSION_SQL = f"""WITH {STAR_CTE}
SELECT date_id, obs_date, month, day_of_month, day_of_week FROM dim_date"""

COMMODITY_DIMENSION_SQL = f"""WITH {_CAT}
SELECT commodity_id, commodity_name, sector_name FROM dim_commodity"""

AREA_DIMENSION_SQL = f"""WITH {STAR_CTE}, {_CAT.lstrip()}
SELECT area_id, area_name, is_producer, is_province FROM area_cat
UNION ALL
SELECT (1006 + n)::INT, CASE WHEN n = 0 THEN 'Nasional' ELSE 'Zona ' || n END,
       NULL, 'n'
FROM range(0, (SELECT greatest(3, coalesce(max(json_array_length(j, '$.detail.zona')), 3))::BIGINT
               FROM retail) + 1) t(n)"""

STATUS_DIMENSION_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE},
legends AS (
  SELECT doc_id, fetched_at, 1 AS status_id,
         json_extract_string(j, '$.detail.status.status_aman') AS legend FROM retail
  UNION ALL SELECT doc_id, fetched_at, 2,
         json_extract_string(j, '$.detail.status.status_waspada') FROM retail
  UNION ALL SELECT doc_id, fetched_at, 3,
         json_extract_string(j, '$.detail.status.status_intervensi') FROM retail
),
best AS (
  SELECT status_id, arg_max(legend, (fetched_at, doc_id)) AS legend
  FROM legends WHERE legend IS NOT NULL GROUP BY status_id
)
SELECT l.status_id, l.status, b.legend AS status_description
FROM (VALUES (1, 'Aman'), (2, 'Waspada'), (3, 'Intervensi')) l(status_id, status)
LEFT JOIN best b USING (status_id)"""

LEGACY_STATUS_DIMENSION_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE},
newest AS (SELECT * FROM retail ORDER BY fetched_at DESC, doc_id DESC LIMIT 1),
legends AS (
  SELECT 1 AS k, json_extract_string(j, '$.detail.status.status_aman') AS legend FROM newest
  UNION ALL SELECT 2, json_extract_string(j, '$.detail.status.status_waspada') FROM newest
  UNION ALL SELECT 3, json_extract_string(j, '$.detail.status.status_intervensi') FROM newest
),
ranked AS (
  SELECT row_number() OVER (ORDER BY legend ASC NULLS FIRST, k)::INT AS status_id,
         legend FROM legends
)
SELECT r.status_id, l.status, r.legend AS status_description
FROM ranked r JOIN (VALUES (1, 'Aman'), (2, 'Waspada'), (3, 'Intervensi')) l(status_id, status)
USING (status_id)"""

FACT_SQL = f"""WITH {STAR_CTE}
SELECT area_level, area_id, commodity_id, avg_price, ceiling_price, disparity_pct, date_id,
       status_id FROM fact"""

FACT_ROW_KEY_SQL = f"""WITH {STAR_CTE}
SELECT date_id, area_id, commodity_id,
       sha256(coalesce(date_id::VARCHAR, '') || '|' || coalesce(area_id::VARCHAR, '') || '|'
              || coalesce(commodity_id::VARCHAR, '')) AS row_key
FROM fact"""

# ---------------------------------------------------------------- checks

PRIMARY_KEY_VIOLATIONS_SQL = f"""WITH {STAR_CTE}, {_CAT.lstrip()},
area_all AS (
  SELECT area_id FROM area_cat
  UNION ALL
  SELECT (1006 + n)::INT FROM range(0, (SELECT greatest(3, coalesce(max(json_array_length(j, '$.detail.zona')), 3))::BIGINT FROM retail) + 1) t(n)
),
keys AS (
  SELECT 'dim_date' AS table_name, coalesce(date_id::VARCHAR, '') AS key_value,
         date_id IS NULL AS has_null FROM dim_date
  UNION ALL SELECT 'dim_commodity', coalesce(commodity_id::VARCHAR, ''), commodity_id IS NULL
  FROM dim_commodity
  UNION ALL SELECT 'dim_area', coalesce(area_id::VARCHAR, ''), area_id IS NULL FROM area_all
  UNION ALL SELECT 'dim_status', k::VARCHAR, false FROM range(1, 4) t(k)
  UNION ALL SELECT 'fact_daily_price',
         coalesce(date_id::VARCHAR, '') || '|' || coalesce(area_id::VARCHAR, '') || '|'
         || coalesce(commodity_id::VARCHAR, ''),
         date_id IS NULL OR area_id IS NULL OR commodity_id IS NULL FROM fact
)
SELECT table_name, key_value, count(*) AS occurrences FROM keys
GROUP BY table_name, key_value HAVING count(*) > 1 OR bool_or(has_null)"""

DISPARITY_MISMATCHES_SQL = f"""WITH {STAR_CTE}
SELECT area_level, area_id, commodity_id, date_id, avg_price, ceiling_price, disparity_pct,
       100.0 * (avg_price - ceiling_price) / ceiling_price AS recomputed
FROM fact
WHERE avg_price IS NOT NULL AND disparity_pct IS NOT NULL AND ceiling_price > 0
  AND abs(disparity_pct - 100.0 * (avg_price - ceiling_price) / ceiling_price) > 0.01"""

STATUS_RULE_MISMATCHES_SQL = f"""WITH {STAR_CTE},
f AS (
  SELECT *, CASE WHEN disparity_pct <= 0 THEN 1 WHEN disparity_pct <= 5 THEN 2
                 WHEN disparity_pct > 5 THEN 3 END AS expected_status_id
  FROM fact WHERE disparity_pct IS NOT NULL
)
SELECT area_level, area_id, commodity_id, date_id, disparity_pct, status_id,
       expected_status_id::INT AS expected_status_id
FROM f WHERE status_id IS DISTINCT FROM expected_status_id"""

# ---------------------------------------------------------------- analytics

STATUS_SUMMARY_SQL = f"""WITH {STAR_CTE}
SELECT area_level, area_id,
       CASE status_id WHEN 1 THEN 'Aman' WHEN 2 THEN 'Waspada' WHEN 3 THEN 'Intervensi'
                      ELSE 'tidak diketahui' END AS status,
       count(*) AS price_rows, avg(avg_price) AS mean_price
FROM fact GROUP BY ALL"""

MONTHLY_SUMMARY_SQL = f"""WITH {STAR_CTE}
SELECT area_level, area_id, commodity_id, date_trunc('month', obs_date)::DATE AS month,
       count(*) AS price_rows, min(avg_price) AS min_price, max(avg_price) AS max_price,
       avg(avg_price) AS mean_price
FROM fact WHERE date_id IS NOT NULL AND avg_price IS NOT NULL GROUP BY ALL"""

NATIONAL_SERIES_SQL = f"""WITH {STAR_CTE}
SELECT doc_id, commodity_id, obs_day, avg_price AS national_price, ceiling_price,
       disparity_pct, status
FROM clean WHERE area_level = 'country'"""

DOCUMENT_MEANS_SQL = f"""WITH {STAR_CTE},
p AS (
  SELECT doc_id, count(*) FILTER (WHERE avg_price > 0) AS provinces,
         exp(avg(ln(avg_price)) FILTER (WHERE avg_price > 0)) AS geo_mean,
         avg(avg_price) FILTER (WHERE avg_price > 0) AS arith_mean
  FROM r_prov GROUP BY doc_id
)
SELECT n.doc_id, n.request_commodity_id AS commodity_id, n.obs_day,
       coalesce(p.provinces, 0) AS provinces, p.geo_mean, p.arith_mean,
       n.avg_price AS stated_price
FROM r_nat n LEFT JOIN p USING (doc_id)"""

RECONCILIATION_SQL = f"""WITH {STAR_CTE},
p AS (
  SELECT doc_id, count(avg_price) AS provinces, avg(avg_price) AS province_mean
  FROM r_prov GROUP BY doc_id
)
SELECT n.doc_id, n.request_commodity_id AS commodity_id, n.obs_day,
       n.avg_price AS stated_price, p.province_mean, coalesce(p.provinces, 0) AS provinces,
       100.0 * (n.avg_price - p.province_mean) / p.province_mean AS diff_pct
FROM r_nat n LEFT JOIN p USING (doc_id)"""

# ---------------------------------------------------------------- province series

SERIES_GAPS_SQL = f"""WITH {STAR_CTE},
g AS (
  SELECT area_id, commodity_id, obs_date,
         lag(obs_date) OVER (PARTITION BY area_id, commodity_id ORDER BY obs_date) AS prev
  FROM ps
)
SELECT area_id, commodity_id, (prev + 1)::DATE AS gap_start, (obs_date - 1)::DATE AS gap_end,
       (obs_date - prev - 1)::INT AS days
FROM g WHERE obs_date - prev > 1"""

DAY_OVER_DAY_SQL = f"""WITH {STAR_CTE},
g AS (
  SELECT *, lag(obs_date) OVER w AS prev_date, lag(avg_price) OVER w AS prev_price
  FROM ps WINDOW w AS (PARTITION BY area_id, commodity_id ORDER BY obs_date)
)
SELECT area_id, commodity_id, obs_date, avg_price, prev_date, prev_price,
       (obs_date - prev_date)::INT AS gap_days,
       100.0 * (avg_price - prev_price) / prev_price AS change_pct
FROM g"""

ROLLING_MEAN_SQL = f"""WITH {STAR_CTE}
SELECT a.area_id, a.commodity_id, a.obs_date, a.avg_price,
       count(*)::INT AS days_in_window, avg(b.avg_price) AS mean_7d
FROM ps a JOIN ps b
  ON a.area_id = b.area_id AND a.commodity_id IS NOT DISTINCT FROM b.commodity_id
 AND b.obs_date BETWEEN a.obs_date - 6 AND a.obs_date
GROUP BY ALL"""

BREACH_DAYS_SQL = f"""WITH {STAR_CTE}
SELECT area_id, commodity_id, date_trunc('month', obs_date)::DATE AS month,
       count(*) AS observed_days,
       count(*) FILTER (WHERE ceiling_price IS NOT NULL AND avg_price > ceiling_price)
         AS breach_days,
       count(*) FILTER (WHERE ceiling_price IS NOT NULL AND avg_price > ceiling_price)
         / count(*) AS breach_share
FROM ps GROUP BY ALL"""

DISPARITY_TOP3_SQL = f"""WITH {STAR_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY commodity_id, obs_date
                               ORDER BY disparity_pct DESC, area_id) AS rank
  FROM ps WHERE disparity_pct IS NOT NULL
)
SELECT commodity_id, obs_date, rank::INT AS rank, area_id, disparity_pct, avg_price
FROM r WHERE rank <= 3"""

ALERT_STREAKS_SQL = f"""WITH {STAR_CTE},
a AS (
  SELECT *, obs_date - row_number() OVER (PARTITION BY area_id, commodity_id
                                          ORDER BY obs_date)::INT AS island
  FROM ps WHERE status_id IN (2, 3)
)
SELECT area_id, commodity_id, min(obs_date) AS streak_start, max(obs_date) AS streak_end,
       count(*)::INT AS days, count(*) FILTER (WHERE status_id = 3)::INT AS intervene_days,
       max(disparity_pct) AS peak_disparity
FROM a GROUP BY area_id, commodity_id, island HAVING count(*) >= 3"""

FORWARD_FILL_SQL = f"""WITH {STAR_CTE},
b AS (SELECT area_id, commodity_id, min(obs_date) AS lo, max(obs_date) AS hi FROM ps GROUP BY ALL),
days AS (
  SELECT area_id, commodity_id, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS obs_date
  FROM b
)
SELECT d.area_id, d.commodity_id, d.obs_date, p.avg_price, p.obs_date AS source_date,
       p.obs_date <> d.obs_date AS filled
FROM days d ASOF JOIN ps p
  ON d.area_id = p.area_id AND coalesce(d.commodity_id, -1) = coalesce(p.commodity_id, -1)
 AND d.obs_date >= p.obs_date"""

OUTLIERS_SQL = f"""WITH {STAR_CTE},
m AS (
  SELECT *, median(avg_price) OVER (PARTITION BY area_id, commodity_id,
                                    date_trunc('month', obs_date)) AS month_median
  FROM ps
)
SELECT area_id, commodity_id, obs_date, avg_price, month_median::DOUBLE AS month_median,
       100.0 * (avg_price - month_median) / month_median AS deviation_pct
FROM m WHERE abs(100.0 * (avg_price - month_median) / month_median) > 20"""

PRODUCER_GAP_SQL = f"""WITH {STAR_CTE}, {_CAT.lstrip()},
flags AS (
  SELECT area_id, bool_and(is_producer IS NOT DISTINCT FROM 'y') AS all_y,
         bool_and(is_producer IS NOT DISTINCT FROM 'n') AS all_n
  FROM area_cat WHERE area_id IS NOT NULL GROUP BY area_id
),
j AS (
  SELECT p.*, f.all_y AS producer FROM ps p JOIN flags f USING (area_id)
  WHERE f.all_y OR f.all_n
),
g AS (
  SELECT commodity_id, obs_date,
         avg(avg_price) FILTER (WHERE producer) AS producer_mean,
         avg(avg_price) FILTER (WHERE NOT producer) AS consumer_mean,
         count(*) FILTER (WHERE producer) AS producers,
         count(*) FILTER (WHERE NOT producer) AS consumers
  FROM j GROUP BY ALL
)
SELECT *, 100.0 * (consumer_mean - producer_mean) / producer_mean AS gap_pct
FROM g WHERE producers > 0 AND consumers > 0"""

SECTOR_MONTHLY_SQL = f"""WITH {STAR_CTE}, {_CAT.lstrip()},
sectors AS (
  SELECT commodity_id,
         CASE WHEN count(*) = count(sector_name) AND min(sector_name) = max(sector_name)
              THEN min(sector_name) END AS sector_name
  FROM dim_commodity WHERE commodity_id IS NOT NULL GROUP BY commodity_id
)
SELECT s.sector_name, date_trunc('month', p.obs_date)::DATE AS month,
       count(*) AS series_days, avg(p.disparity_pct) AS mean_disparity,
       count(*) FILTER (WHERE p.status_id IN (2, 3)) AS alert_days
FROM ps p LEFT JOIN sectors s USING (commodity_id) GROUP BY ALL"""

# ---------------------------------------------------------------- orders

ORDER_EVENTS_CTE = """
msgs AS (
  SELECT m.*, CASE WHEN m.value IS NOT NULL AND json_valid(m.value)
                        AND json_type(m.value::JSON) = 'OBJECT' THEN m.value::JSON END AS j
  FROM order_messages m
),
events AS (
  SELECT kafka_partition, kafka_offset, kafka_ts::TIMESTAMP AS kafka_ts,
    CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id') END AS order_id,
    CASE WHEN json_type(j, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.customer_id') AS INTEGER) END AS customer_id,
    CASE WHEN json_type(j, '$.furniture') = 'VARCHAR' THEN json_extract_string(j, '$.furniture') END AS furniture,
    CASE WHEN json_type(j, '$.color') = 'VARCHAR' THEN json_extract_string(j, '$.color') END AS color,
    CASE WHEN json_type(j, '$.price') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.price') AS INTEGER) END AS price,
    CASE WHEN json_type(j, '$.ts') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(j, '$.ts')::DOUBLE END AS ts
  FROM msgs WHERE j IS NOT NULL
),
decoded AS (
  SELECT *, make_timestamp(round(ts * 1000000)::BIGINT) AS event_time FROM events
),
orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY kafka_ts, kafka_partition, kafka_offset) AS rn
    FROM decoded WHERE order_id IS NOT NULL)
  WHERE rn = 1
  UNION ALL SELECT * FROM decoded WHERE order_id IS NULL
),
lat AS (
  SELECT *, (epoch_us(kafka_ts) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
  FROM orders WHERE event_time IS NOT NULL
),
on_time AS (SELECT * FROM lat WHERE lateness_seconds <= 7200)"""

ORDER_VERDICTS_SQL = """WITH
msgs AS (
  SELECT m.*, CASE WHEN m.value IS NOT NULL AND json_valid(m.value)
                        AND json_type(m.value::JSON) = 'OBJECT' THEN m.value::JSON END AS j
  FROM order_messages m
),
r AS (
  SELECT kafka_partition, kafka_offset,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN j IS NULL THEN 'malformed_json'
      WHEN json_type(j, '$.order_id') IS NULL OR json_type(j, '$.customer_id') IS NULL
        OR json_type(j, '$.furniture') IS NULL OR json_type(j, '$.color') IS NULL
        OR json_type(j, '$.price') IS NULL OR json_type(j, '$.ts') IS NULL THEN 'missing_field'
      WHEN json_type(j, '$.order_id') NOT IN ('VARCHAR', 'NULL')
        OR json_type(j, '$.furniture') NOT IN ('VARCHAR', 'NULL')
        OR json_type(j, '$.color') NOT IN ('VARCHAR', 'NULL')
        OR json_type(j, '$.customer_id') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
        OR json_type(j, '$.price') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
        OR json_type(j, '$.ts') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL') THEN 'bad_type'
    END AS reason
  FROM msgs
)
SELECT kafka_partition, kafka_offset, reason IS NULL AS valid, reason FROM r"""

ORDERS_DEDUP_SQL = f"""WITH {ORDER_EVENTS_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts, order_id, customer_id, furniture, color,
       price, ts, event_time FROM orders"""

LATE_ORDERS_SQL = f"""WITH {ORDER_EVENTS_CTE}
SELECT kafka_partition, kafka_offset, order_id, event_time, kafka_ts, lateness_seconds
FROM lat WHERE lateness_seconds > 7200"""

ORDER_WINDOW_TOTALS_SQL = f"""WITH {ORDER_EVENTS_CTE}
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS orders, sum(price) AS revenue, avg(price) AS mean_price
FROM on_time GROUP BY 1, 2"""

CUSTOMER_SESSIONS_SQL = f"""WITH {ORDER_EVENTS_CTE},
s AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS new_session
  FROM on_time WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, kafka_partition, kafka_offset)
),
n AS (
  SELECT *, sum(new_session) OVER (PARTITION BY customer_id
        ORDER BY event_time, kafka_partition, kafka_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS orders, sum(price) AS revenue
FROM n GROUP BY customer_id, sid"""

REVENUE_BY_KIND_SQL = f"""WITH {ORDER_EVENTS_CTE}
SELECT lower(regexp_replace(furniture, '^\\s+|\\s+$', '', 'g')) AS furniture,
       lower(regexp_replace(color, '^\\s+|\\s+$', '', 'g')) AS color,
       count(*) AS orders, sum(price) AS revenue, avg(price) AS mean_price
FROM orders GROUP BY 1, 2"""

SPEND_SUMMARY_SQL = f"""WITH {ORDER_EVENTS_CTE}
SELECT customer_id, count(*) AS orders, sum(price) AS revenue,
       min(event_time) AS first_order_at, max(event_time) AS last_order_at
FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TOP_CUSTOMERS_SQL = f"""WITH {ORDER_EVENTS_CTE},
s AS (
  SELECT customer_id, count(*) AS orders, sum(price) AS revenue
  FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY revenue DESC, customer_id)::INT AS rank,
         customer_id, orders, revenue
  FROM s WHERE revenue IS NOT NULL)
WHERE rank <= 10"""

EVENT_LAG_SQL = f"""WITH {ORDER_EVENTS_CTE},
l AS (
  SELECT *, (epoch_us(kafka_ts) - epoch_us(event_time)) / 1000000.0 AS lag
  FROM decoded WHERE event_time IS NOT NULL
)
SELECT date_trunc('hour', kafka_ts) AS broker_hour, count(*) AS messages,
       avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 7200) AS late_messages,
       count(*) FILTER (WHERE lag < 0) AS ahead_messages
FROM l GROUP BY 1"""

# ---------------------------------------------------------------- more analytics

CEILING_PERIODS_SQL = f"""WITH {STAR_CTE},
obs AS (
  SELECT commodity_id, coalesce(zone, 0) AS zone, obs_day AS day, doc_id,
         {lenient_sql('ceiling_text')} AS ceiling_price
  FROM r_rows WHERE area_level IN ('zone', 'country')
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY commodity_id, zone ORDER BY day, doc_id)
          - row_number() OVER (PARTITION BY commodity_id, zone, ceiling_price
                               ORDER BY day, doc_id) AS grp
  FROM obs WHERE ceiling_price IS NOT NULL
)
SELECT commodity_id, zone::INT AS zone, ceiling_price, min(day) AS valid_from,
       max(day) AS valid_to, count(*) AS observations
FROM o GROUP BY commodity_id, zone, ceiling_price, grp"""

LEVEL_MARGINS_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE},
nat AS (
  SELECT level_id, commodity_id, obs_day, fetched_at, doc_id,
         TRY_CAST(json_extract_string(j, '$.detail.hargaratarata') AS INTEGER) AS price
  FROM cur
),
g AS (
  SELECT commodity_id, obs_day,
         count(*) FILTER (WHERE level_id = 1) AS l1, count(*) FILTER (WHERE level_id = 3) AS l3,
         arg_max(price, (fetched_at, doc_id)) FILTER (WHERE level_id = 1) AS producer_price,
         arg_max(price, (fetched_at, doc_id)) FILTER (WHERE level_id = 2) AS wholesale_price,
         arg_max(price, (fetched_at, doc_id)) FILTER (WHERE level_id = 3) AS retail_price
  FROM nat GROUP BY commodity_id, obs_day
)
SELECT commodity_id, obs_day, producer_price, wholesale_price, retail_price,
       100.0 * (retail_price - producer_price) / producer_price AS margin_pct
FROM g WHERE l1 > 0 AND l3 > 0"""

COVERAGE_SQL = f"""WITH {STAR_CTE}, {_CAT.lstrip()},
ids AS (SELECT DISTINCT area_id FROM area_cat WHERE area_id IS NOT NULL),
rep AS (
  SELECT DISTINCT doc_id, area_id FROM r_prov
  WHERE area_id IS NOT NULL AND avg_price IS NOT NULL
),
per AS (
  SELECT n.doc_id, n.request_commodity_id AS commodity_id, n.obs_day,
         (SELECT count(*) FROM rep WHERE rep.doc_id = n.doc_id) AS reported,
         (SELECT count(*) FROM ids) AS catalog_areas,
         (SELECT count(*) FROM ids WHERE area_id NOT IN
            (SELECT area_id FROM rep WHERE rep.doc_id = n.doc_id)) AS missing
  FROM r_nat n
)
SELECT * FROM per"""

REFETCH_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE}
SELECT level_id, commodity_id, period_date, count(*) AS accepted_fetches,
       count(DISTINCT body) AS distinct_bodies, min(fetched_at)::TIMESTAMP AS first_fetched_at,
       max(fetched_at)::TIMESTAMP AS last_fetched_at, count(DISTINCT body) > 1 AS changed
FROM accepted GROUP BY level_id, commodity_id, period_date HAVING count(*) >= 2"""

FOREIGN_KEY_ORPHANS_SQL = f"""WITH {STAR_CTE}, {_CAT.lstrip()},
area_all AS (
  SELECT area_id FROM area_cat
  UNION ALL
  SELECT (1006 + n)::INT FROM range(0, (SELECT greatest(3, coalesce(max(json_array_length(j, '$.detail.zona')), 3))::BIGINT FROM retail) + 1) t(n)
),
k AS (
  SELECT 'date_id' AS column_name, date_id AS key_value FROM fact
  WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_date)
  UNION ALL SELECT 'commodity_id', commodity_id FROM fact
  WHERE commodity_id IS NOT NULL
    AND commodity_id NOT IN (SELECT commodity_id FROM dim_commodity WHERE commodity_id IS NOT NULL)
  UNION ALL SELECT 'area_id', area_id FROM fact
  WHERE area_id IS NOT NULL
    AND area_id NOT IN (SELECT area_id FROM area_all WHERE area_id IS NOT NULL)
  UNION ALL SELECT 'status_id', status_id FROM fact
  WHERE status_id IS NOT NULL AND status_id NOT IN (1, 2, 3)
)
SELECT column_name, key_value::INT AS key_value, count(*) AS fact_rows
FROM k GROUP BY ALL"""

COLUMN_WIDTH_REPORT_SQL = f"""WITH {JUDGED_DOCUMENTS_CTE}, {_CAT.lstrip()},
status_dim AS (
  SELECT l.status, b.legend AS status_description
  FROM (VALUES (1, 'Aman'), (2, 'Waspada'), (3, 'Intervensi')) l(status_id, status)
  LEFT JOIN (
    SELECT status_id, arg_max(legend, (fetched_at, doc_id)) AS legend FROM (
      SELECT doc_id, fetched_at, 1 AS status_id,
             json_extract_string(j, '$.detail.status.status_aman') AS legend FROM retail
      UNION ALL SELECT doc_id, fetched_at, 2,
             json_extract_string(j, '$.detail.status.status_waspada') FROM retail
      UNION ALL SELECT doc_id, fetched_at, 3,
             json_extract_string(j, '$.detail.status.status_intervensi') FROM retail)
    WHERE legend IS NOT NULL GROUP BY status_id) b USING (status_id)
),
area_dim AS (
  SELECT area_name, is_province, is_producer FROM area_cat
  UNION ALL
  SELECT CASE WHEN n = 0 THEN 'Nasional' ELSE 'Zona ' || n END, 'n', NULL
  FROM range(0, (SELECT greatest(3, coalesce(max(json_array_length(j, '$.detail.zona')), 3))::BIGINT FROM retail) + 1) t(n)
),
v AS (
  SELECT 'dim_status' AS table_name, 'status' AS column_name, 50 AS max_length, status AS t FROM status_dim
  UNION ALL SELECT 'dim_status', 'status_description', 255, status_description FROM status_dim
  UNION ALL SELECT 'dim_area', 'area_name', 255, area_name FROM area_dim
  UNION ALL SELECT 'dim_area', 'is_province', 10, is_province FROM area_dim
  UNION ALL SELECT 'dim_area', 'is_producer', 10, is_producer FROM area_dim
  UNION ALL SELECT 'dim_commodity', 'commodity_name', 255, commodity_name FROM dim_commodity
  UNION ALL SELECT 'dim_commodity', 'sector_name', 255, sector_name FROM dim_commodity
)
SELECT table_name, column_name, max_length::INT AS max_length,
       count(*) FILTER (WHERE length(t) > max_length) AS violations,
       coalesce(max(length(t)), 0)::INT AS longest
FROM v GROUP BY ALL"""

STORED_FACT_SQL = FACT_SQL

TABLE_ROW_COUNTS_SQL = f"""WITH {STAR_CTE}, {_CAT.lstrip()}
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS row_count
UNION ALL SELECT 'dim_commodity', (SELECT count(*) FROM dim_commodity)
UNION ALL SELECT 'dim_area', (SELECT count(*) FROM area_cat)
  + (SELECT greatest(3, coalesce(max(json_array_length(j, '$.detail.zona')), 3)) + 1 FROM retail)
UNION ALL SELECT 'dim_status', 3
UNION ALL SELECT 'fact_daily_price', (SELECT count(*) FROM fact)"""

STREAMED_FACT_SQL = f"""WITH {STAR_CTE}
SELECT doc_id, obs_date, area_level, area_id, commodity_id, avg_price, ceiling_price,
       disparity_pct, status_id FROM fact"""

LANDED_PRICES_SQL = f"""WITH {STAR_CTE}
SELECT obs_date, area_id, commodity_id, avg_price, ceiling_text, disparity_pct, color
FROM r_rows"""

AREA_MERGE_SQL = f"""WITH {_CAT},
newest AS (SELECT max({{'f': fetched_at, 'd': doc_id}}) AS w FROM prov_cat),
per_id AS (
  SELECT id AS area_id,
         arg_max(nama, (fetched_at, doc_id, position)) AS area_name,
         arg_max(is_produsen, (fetched_at, doc_id, position)) AS is_producer,
         min(fetched_at)::TIMESTAMP AS first_seen, max(fetched_at)::TIMESTAMP AS last_seen,
         max({{'f': fetched_at, 'd': doc_id}}) AS last_fetch
  FROM prov_cat WHERE id IS NOT NULL GROUP BY id
)
SELECT area_id, area_name, is_producer, first_seen, last_seen,
       last_fetch = (SELECT w FROM newest) AS in_latest
FROM per_id"""

THRESHOLD_FIT_SQL = f"""WITH {STAR_CTE},
t AS (
  SELECT disparity_pct AS v,
         CASE color WHEN 'green' THEN 1 WHEN 'yellow' THEN 2 WHEN 'red' THEN 3 END AS label
  FROM clean
  WHERE area_level = 'province' AND disparity_pct IS NOT NULL
    AND color IN ('green', 'yellow', 'red')
),
c AS (
  SELECT v, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 2) AS n2,
         count(*) FILTER (WHERE label = 3) AS n3
  FROM t GROUP BY v
),
p AS (
  SELECT v, sum(n2) OVER w - sum(n1) OVER w AS f, sum(n3) OVER w - sum(n2) OVER w AS g
  FROM c WINDOW w AS (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
b AS (
  SELECT v, g, min({{'f': f, 'v': v}}) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING
                                            AND CURRENT ROW) AS best
  FROM p
),
tot AS (SELECT sum(n1) + sum(n2) AS base, sum(n1 + n2 + n3) AS n FROM c)
SELECT best.v AS green_max, b.v AS yellow_max, tot.n::BIGINT AS training_rows,
       (tot.base + best.f + b.g)::BIGINT AS errors
FROM b, tot
ORDER BY errors, green_max, yellow_max
LIMIT 1"""

DECODED_EVENTS_SQL = f"""WITH {ORDER_EVENTS_CTE}
SELECT kafka_partition, kafka_offset, kafka_ts, order_id, customer_id, furniture, color,
       price, ts, event_time FROM decoded"""

REPLAYED_FACT_SQL = "WITH " + JUDGED_DOCUMENTS_CTE + """,
ret AS (
  SELECT a.*, CASE WHEN regexp_full_match(period_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                   THEN try_strptime(period_date, '%d/%m/%Y')::DATE END AS obs_day,
         dense_rank() OVER (ORDER BY fetched_at::DATE) AS batch
  FROM accepted a WHERE level_id = 3
),
counted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch, level_id, commodity_id, period_date
                                 ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM ret)
  WHERE rn = 1
),""" + price_rows_cte("counted", "k").lstrip() + f""",
rows AS (
  SELECT k.*, c.batch, {lenient_sql('k.ceiling_text')} AS ceiling_price,
         CASE k.color WHEN 'green' THEN 1 WHEN 'yellow' THEN 2 WHEN 'red' THEN 3 END AS status_id
  FROM k_rows k JOIN counted c USING (doc_id)
),
first_seen AS (
  SELECT obs_date, min(batch) AS b FROM rows WHERE obs_date IS NOT NULL GROUP BY obs_date
),
keys AS (
  SELECT obs_date, dense_rank() OVER (ORDER BY b, obs_date)::INT AS date_id FROM first_seen
),
last_doc AS (
  SELECT request_commodity_id, obs_day, max({{'b': batch, 'f': fetched_at, 'd': doc_id}}).d AS doc_id
  FROM rows GROUP BY request_commodity_id, obs_day
)
SELECT r.doc_id, r.obs_date, r.area_level, r.area_id, r.commodity_id, r.avg_price,
       r.ceiling_price, r.disparity_pct, k.date_id, r.status_id::INT AS status_id
FROM rows r JOIN last_doc l USING (doc_id) LEFT JOIN keys k USING (obs_date)"""
